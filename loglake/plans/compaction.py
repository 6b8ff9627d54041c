"""Merging the small files that frequent loads leave in the raw event table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.plans.storage import MERGED_PART, merged_loads_path, write_partitions
from loglake.session import checkpointed, run_dir
from loglake.sources.tables import read_raw_table

ROWS_PER_FILE = 1_000_000


def describe_dates(table: DataFrame) -> DataFrame:
    """(event_date, row_count, loads, files) of the raw table as it is stored."""
    cells = table.groupBy("event_date", "load_id", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return cells.groupBy("event_date").agg(
        F.sum("n").alias("row_count"), F.countDistinct("load_id").alias("loads"), F.countDistinct("file").alias("files")
    )


def in_few_parts(rows: DataFrame, parts: int) -> DataFrame:
    """Stored rows in ``parts`` partitions at most, each made of whole files, so nothing is shuffled."""
    return rows.coalesce(parts).sortWithinPartitions("load_id", "event_time")


def compact_raw(spark: SparkSession, target: str, dates: list[str] | None = None,
                rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite each date of the raw table that has more files than its rows need; no event changes.

    Returns event_date, row_count, loads, files_before and files_after of the
    given dates, or of all.  The rows are copied to a table of their own before
    any file is replaced.  If a date can't be put in place, the error names the
    folder of that copy, which still holds all of its rows.  Loads must not write
    to the same dates meanwhile; afterwards a load can be retried as before.
    """
    table = read_raw_table(spark, target)
    if dates is not None:
        table = table.where(F.col("event_date").isin([F.lit(day).cast("date") for day in dates]))
    before = checkpointed(describe_dates(table))
    needed = 1 + F.floor(F.col("row_count") / rows_per_file)
    crowded = {row["event_date"]: row["needed"] for row in before.where(F.col("files") > needed).select("event_date", needed.alias("needed")).collect()}
    if crowded:
        chosen = table.where(F.col("event_date").isin([F.lit(day) for day in crowded]))
        copy = run_dir(spark, "compaction")

        # A file holds rows of one date only, so both steps join whole files and shuffle nothing.
        def copy_rows(day) -> None:
            rows = chosen.where(F.col("event_date") == F.lit(day)).drop("event_date")
            rows.coalesce(crowded[day]).write.parquet(f"{copy}/event_date={day}")

        def put_in_place(day) -> None:
            rows = in_few_parts(spark.read.parquet(f"{copy}/event_date={day}"), crowded[day])
            writer = rows.withColumn("part", F.lit(MERGED_PART).cast("bigint")).write.mode("overwrite")
            try:
                writer.option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{target}/event_date={day}")
            except Exception as failure:
                raise RuntimeError(f"{day} was not replaced; its rows are in {copy}/event_date={day}") from failure

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(copy_rows, crowded))
            merged = spark.read.parquet(copy).select("load_id", "event_date").distinct()
            write_partitions(merged, merged_loads_path(target), ["event_date"])
            list(pool.map(put_in_place, crowded))
    after = describe_dates(read_raw_table(spark, target)).select("event_date", "row_count", "loads", F.col("files").alias("files_after"))
    return before.select("event_date", F.col("files").alias("files_before")).join(after, "event_date").select(
        "event_date", "row_count", "loads", "files_before", "files_after"
    )
