"""Hot and archive tiers of the raw events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.time import fmt, ntz, parse_bound
from loglake.plans.storage import write_partitions


def tier_logs(logs: DataFrame, hot_path: str, archive_path: str, as_of: str, hot_days: int = 30) -> None:
    """Write the last ``hot_days`` days before ``as_of`` to the hot table and all rows to the archive.

    Both are partitioned by event date.  The archive replaces the dates it
    receives, so a rerun replaces rather than adds; the hot table is rewritten
    whole, so dates older than the window leave it.
    """
    start = fmt(parse_bound(as_of) - timedelta(days=hot_days))
    dated = logs.withColumn("event_date", F.to_date("event_time"))
    write_partitions(dated, archive_path, ["event_date"])
    hot = dated.where((F.col("event_time") >= ntz(start)) & (F.col("event_time") < ntz(as_of)))
    hot.hint("rebalance", F.col("event_date")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(hot_path)


def tier_summary(spark: SparkSession, hot_path: str, archive_path: str) -> DataFrame:
    """(tier, event_date, row_count) of both tiers as written."""
    parts = []
    for tier, path in (("hot", hot_path), ("archive", archive_path)):
        parts.append(
            spark.read.schema("event_date date").parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(tier).alias("tier"), "event_date", "row_count")
        )
    return parts[0].unionByName(parts[1])
