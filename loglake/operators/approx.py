"""Sketch-based summaries for high-volume hours and days.

* Distinct sources: HyperLogLog sketches (``hll_sketch_agg``) per hour.  The
  sketches are mergeable (``hll_union_agg``), so days or weeks are rolled up
  from hourly sketches with the same error bound.
* Count quantiles: ``percentile_approx`` (Greenwald-Khanna) over per-source
  counts, rank error 1/accuracy.
* Heavy hitters: sources are counted per day with partial aggregation, which
  spills instead of growing, and only those with a share of phi are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.time import date_of, hour_floor

# lgConfigK of the HLL sketches: 2^12 buckets, relative standard error ~1.6%.
HLL_LG_K = 12


def hourly_source_sketches(logs: DataFrame) -> DataFrame:
    """(event_hour, sources_sketch, exact_rows) with an HLL sketch of non-NULL src_ip.

    The sketch skips empty strings, so every address gets a prefix; '' counts as one.
    """
    return (
        logs.where(F.col("src_ip").isNotNull())
        .groupBy(hour_floor("event_time").alias("event_hour"))
        .agg(F.hll_sketch_agg(F.concat(F.lit("s"), "src_ip"), HLL_LG_K).alias("sources_sketch"), F.count(F.lit(1)).alias("exact_rows"))
    )


def approx_distinct_sources_hourly(logs: DataFrame) -> DataFrame:
    """(event_hour, distinct_sources_est, exact_rows)."""
    sketches = hourly_source_sketches(logs)
    return sketches.select(
        "event_hour",
        F.hll_sketch_estimate("sources_sketch").cast("double").alias("distinct_sources_est"),
        "exact_rows",
    )


def merge_source_sketches(sketches: DataFrame, period_col: str = "event_date") -> DataFrame:
    """Roll hourly sketches up to days: (event_date, distinct_sources_est)."""
    return sketches.groupBy(F.to_date("event_hour").alias(period_col)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sources_sketch")).cast("double").alias("distinct_sources_est")
    )


def source_count_quantiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """(event_hour, sources, p50, p90, p99) of per-source hourly counts."""
    from loglake.operators.marts import hourly_source_counts

    counts = hourly_source_counts(logs)
    q = F.percentile_approx("event_count", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("event_hour").agg(F.count(F.lit(1)).alias("sources"), q.alias("_q")).select(
        "event_hour",
        "sources",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters_daily(logs: DataFrame, phi: float = 0.01) -> DataFrame:
    """(event_date, src_ip, est_count) for sources with at least ``phi`` of their day's rows; counts are exact."""
    rows = logs.where(F.col("src_ip").isNotNull()).select(date_of("event_time").alias("event_date"), "src_ip")
    counted = rows.groupBy("event_date", "src_ip").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counted.groupBy("event_date").agg(F.sum("est_count").alias("_day_rows"))
    heavy = counted.join(totals, "event_date").where(F.col("est_count") >= F.lit(phi) * F.col("_day_rows"))
    return heavy.select("event_date", "src_ip", "est_count")
