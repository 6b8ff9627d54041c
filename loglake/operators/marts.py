"""The four hourly marts and their interval variants.

Every mart is one partial/final hash aggregation over the scanned events; the
top-talker ranking adds a window whose rank filter Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so an hour with millions of sources
never lands whole in one task.  A flooding source is absorbed by the partial
(map-side) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.devices import THREAT_TYPES, classify_device
from loglake.functions.time import date_of, hour_floor, ntz, parse_bound


def scan_interval(logs: DataFrame, start: str, end: str, time_col: str = "event_time") -> DataFrame:
    """Rows with start <= event_time < end.

    The bounds are zone-less literals, so Catalyst pushes them into the parquet
    scan.  When the table is partitioned by ``event_date`` the date predicate
    prunes partitions too.
    """
    cond = (F.col(time_col) >= ntz(start)) & (F.col(time_col) < ntz(end))
    if "event_date" in logs.columns:
        first = parse_bound(start).date().isoformat()
        last = parse_bound(end).date().isoformat()
        cond = cond & (F.col("event_date") >= F.lit(first).cast("date")) & (
            F.col("event_date") <= F.lit(last).cast("date")
        )
    return logs.where(cond)


def hourly_device_stats(logs: DataFrame) -> DataFrame:
    """(event_hour, device_name, event_type, event_count).

    Names compare case-insensitively: device names are reported lower case,
    event types upper case.  Rows with a NULL key are left out.
    """
    return (
        logs.where(F.col("device_name").isNotNull() & F.col("event_type").isNotNull())
        .groupBy(
            hour_floor("event_time").alias("event_hour"),
            F.lower("device_name").alias("device_name"),
            F.upper("event_type").alias("event_type"),
        )
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def filter_threat_events(logs: DataFrame, types=THREAT_TYPES) -> DataFrame:
    """Rows whose upper-cased event type is a threat type (DENY is not)."""
    return logs.where(F.upper("event_type").isin(list(types)))


def threat_candidates(logs: DataFrame, min_count: int = 1, types=THREAT_TYPES) -> DataFrame:
    """(event_hour, src_ip, event_type, occurrence_count), kept when count >= min_count.

    The threshold applies per event type, not per address.
    """
    return (
        filter_threat_events(logs, types)
        .where(F.col("src_ip").isNotNull())
        .groupBy(
            hour_floor("event_time").alias("event_hour"),
            F.col("src_ip"),
            F.upper("event_type").alias("event_type"),
        )
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
        .where(F.col("occurrence_count") >= min_count)
    )


def hourly_device_type_trend(logs: DataFrame, rules: str = "shipped") -> DataFrame:
    """(event_hour, device_type, total_events) with the shipped or design prefix rules."""
    return logs.groupBy(
        hour_floor("event_time").alias("event_hour"),
        classify_device("device_name", rules).alias("device_type"),
    ).agg(F.count(F.lit(1)).alias("total_events"))


def hourly_source_counts(logs: DataFrame) -> DataFrame:
    """(event_hour, src_ip, event_count) over all event types; NULL src_ip left out."""
    return (
        logs.where(F.col("src_ip").isNotNull())
        .groupBy(hour_floor("event_time").alias("event_hour"), "src_ip")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def rank_top(counts: DataFrame, period_col: str, k: int = 10) -> DataFrame:
    """Keep the k largest counts per period; ties go to the smaller src_ip (binary order)."""
    w = Window.partitionBy(period_col).orderBy(F.col("event_count").desc(), F.col("src_ip").asc())
    return (
        counts.withColumn("rank_no", F.row_number().over(w).cast("int"))
        .where(F.col("rank_no") <= k)
    )


def hourly_top_talkers(logs: DataFrame, k: int = 10) -> DataFrame:
    """(event_hour, src_ip, event_count, rank_no): the k busiest sources of each hour."""
    return rank_top(hourly_source_counts(logs), "event_hour", k)


def daily_top_talkers(logs: DataFrame, k: int = 10) -> DataFrame:
    """(event_date, src_ip, event_count, rank_no): the k busiest sources of each day."""
    counts = (
        logs.where(F.col("src_ip").isNotNull())
        .groupBy(date_of("event_time").alias("event_date"), "src_ip")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return rank_top(counts, "event_date", k)


def _interval_label(start: str):
    return hour_floor(ntz(start)).alias("event_hour")


def interval_device_stats(logs: DataFrame, start: str, end: str) -> DataFrame:
    """Device activity over [start, end) as one bucket labelled with the start hour."""
    scanned = scan_interval(logs, start, end)
    return (
        scanned.where(F.col("device_name").isNotNull() & F.col("event_type").isNotNull())
        .groupBy(F.lower("device_name").alias("device_name"), F.upper("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(_interval_label(start), "device_name", "event_type", "event_count")
    )


def interval_threat_candidates(logs: DataFrame, start: str, end: str, min_count: int = 10) -> DataFrame:
    """Threat candidates over [start, end) as one bucket, documented threshold 10."""
    scanned = filter_threat_events(scan_interval(logs, start, end)).where(F.col("src_ip").isNotNull())
    return (
        scanned.groupBy("src_ip", F.upper("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
        .where(F.col("occurrence_count") >= min_count)
        .select(_interval_label(start), "src_ip", "event_type", "occurrence_count")
    )


def interval_device_type_trend(logs: DataFrame, start: str, end: str, rules: str = "design") -> DataFrame:
    """Events per device family over [start, end) as one bucket."""
    return (
        scan_interval(logs, start, end)
        .groupBy(classify_device("device_name", rules).alias("device_type"))
        .agg(F.count(F.lit(1)).alias("total_events"))
        .select(_interval_label(start), "device_type", "total_events")
    )


def interval_top_talkers(logs: DataFrame, start: str, end: str, k: int = 10) -> DataFrame:
    """One ranking of the k busiest sources over [start, end).

    ``orderBy().limit(k)`` plans as a per-partition top-k (TakeOrderedAndProject);
    ranks are then numbered over those k rows only.
    """
    counts = (
        scan_interval(logs, start, end)
        .where(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    top = counts.orderBy(F.col("event_count").desc(), F.col("src_ip").asc()).limit(k)
    w = Window.orderBy(F.col("event_count").desc(), F.col("src_ip").asc())
    return top.select(
        _interval_label(start),
        "src_ip",
        "event_count",
        F.row_number().over(w).cast("int").alias("rank_no"),
    )
