"""Next-day hourly volume forecast per device family.

For each family and hour of day, the forecast is the mean of that hour over
the past days of the history, scaled by the trend of daily totals (last day
versus the history's daily mean, damped by half).  A band of one standard
deviation of the same hour-of-day values comes with it.  Zero-count hours
are counted as zeros.  All of it is grouped aggregation over a small
(family x day x hour) table; no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.devices import classify_device
from loglake.functions.time import hour_at, hour_index, hours_between


def forecast_hourly_volume(logs: DataFrame, start: str, end: str, rules: str = "design") -> DataFrame:
    """(event_hour, device_type, forecast_events, lower_bound, upper_bound, history_days)

    ``event_hour`` runs over the 24 hours of the day after ``end``.
    """
    n_days = hours_between(start, end) // 24
    counts = logs.groupBy(
        classify_device("device_name", rules).alias("device_type"),
        hour_index("event_time", start).alias("_idx"),
    ).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where((F.col("_idx") >= 0) & (F.col("_idx") < n_days * 24))
    by_slot = counts.select(
        "device_type", (F.col("_idx") % 24).alias("hour_of_day"), (F.col("_idx") / 24).cast("int").alias("day"), "n"
    )
    # Sums over days with zero-count days included: mean = sum / n_days.
    slot = by_slot.groupBy("device_type", "hour_of_day").agg(
        F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("ss")
    )
    daily = by_slot.groupBy("device_type").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("day") == n_days - 1, F.col("n"))).alias("last_day")
    )
    mean = F.col("s") / F.lit(n_days)
    var = F.greatest(F.col("ss") / F.lit(n_days) - mean * mean, F.lit(0.0))
    day_mean = F.col("total") / F.lit(n_days)
    trend = F.when(day_mean > 0, F.lit(1.0) + 0.5 * (F.coalesce(F.col("last_day"), F.lit(0)) / day_mean - 1.0)).otherwise(1.0)
    fc = slot.join(daily, "device_type").select(
        hour_at(start, F.lit(n_days * 24) + F.col("hour_of_day")).alias("event_hour"),
        "device_type",
        F.greatest(mean * trend, F.lit(0.0)).alias("forecast_events"),
        F.greatest(mean * trend - F.sqrt(var), F.lit(0.0)).alias("lower_bound"),
        (mean * trend + F.sqrt(var)).alias("upper_bound"),
        F.lit(n_days).alias("history_days"),
    )
    return fc
