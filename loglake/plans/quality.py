"""Data-quality checks and dead-letter summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.time import hour_floor
from loglake.operators.marts import scan_interval
from loglake.plans.storage import replace_hours, write_partitions
from loglake.session import checkpointed


def quality_gate_report(mart: DataFrame, raw: DataFrame, table_name: str = "published_device_stats") -> DataFrame:
    """Five checks of a device mart → (table_name, check_name, violations).

    null_key, bad_count, duplicate_key, not_on_hour, and count_mismatch: hours
    of the mart whose counts do not sum to the raw rows of that hour with
    non-NULL device_name and event_type.
    """
    keys = ["event_hour", "device_name", "event_type"]
    hour = F.col("event_hour")
    row_checks = mart.agg(
        F.count_if(hour.isNull() | F.col("device_name").isNull() | F.col("event_type").isNull()).alias("null_key"),
        F.count_if(F.col("event_count").isNull() | (F.col("event_count") < 1)).alias("bad_count"),
        F.count_if((F.minute(hour) != 0) | (F.second(hour) != 0)).alias("not_on_hour"),
    )
    # count_distinct skips rows with a NULL key; count those keys exactly with a grouping.
    dup = (
        mart.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.sum(F.col("_n") - 1).alias("duplicate_key"))
    )
    mart_hours = mart.where(hour.isNotNull()).groupBy("event_hour").agg(F.sum("event_count").alias("_mart_total"))
    hours = mart_hours.select("event_hour")
    first, last = hours.agg(F.min("event_hour"), F.max("event_hour")).first()
    # Plain bounds reach the parquet reader, which skips the history that the mart does not cover.
    covered = raw.where(F.lit(False)) if first is None else scan_interval(raw, str(first), str(last + timedelta(hours=1)))
    raw_hours = (
        covered.where(F.col("device_name").isNotNull() & F.col("event_type").isNotNull())
        .select(hour_floor("event_time").alias("event_hour"))
        .join(hours, "event_hour", "left_semi")
        .groupBy("event_hour")
        .agg(F.count(F.lit(1)).alias("_raw_total"))
    )
    mismatch = (
        mart_hours.join(raw_hours, "event_hour", "left")
        .agg(F.count_if(~F.col("_mart_total").eqNullSafe(F.coalesce(F.col("_raw_total"), F.lit(0)))).alias("count_mismatch"))
    )
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("violations"))

    stacked = (
        one(row_checks, "null_key")
        .unionByName(one(row_checks, "bad_count"))
        .unionByName(one(dup, "duplicate_key"))
        .unionByName(one(row_checks, "not_on_hour"))
        .unionByName(one(mismatch, "count_mismatch"))
    )
    return stacked.select(F.lit(table_name).alias("table_name"), "check_name", "violations")


def publish_if_clean(mart: DataFrame, raw: DataFrame, target: str) -> DataFrame:
    """Write the mart only when every check passes, and return the report of the checks.

    Any violation leaves the target as it was.
    """
    report = checkpointed(quality_gate_report(mart, raw))
    if report.where("violations > 0").isEmpty():
        write_partitions(mart.withColumn("event_date", F.to_date("event_hour")), target, ["event_date"])
    return report


def judge_hours(mart: DataFrame, raw: DataFrame) -> DataFrame:
    """(event_hour, reason) of every hour of a device mart; the reason is NULL when all checks pass.

    The checks are those of the whole mart: keys without NULLs, once each and on
    the hour, positive counts, and as many events as the raw table has for the hour.
    """
    hour = F.col("event_hour")
    per_key = mart.groupBy("event_hour", "device_name", "event_type").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.coalesce("event_count", F.lit(0))).alias("least"), F.sum("event_count").alias("events")
    )
    per_hour = per_key.groupBy("event_hour").agg(
        F.count_if(F.col("device_name").isNull() | F.col("event_type").isNull()).alias("nulls"),
        F.max("copies").alias("copies"),
        F.min("least").alias("least"),
        F.sum("events").alias("events"),
    )
    first, last = mart.agg(F.min("event_hour"), F.max("event_hour")).first()
    covered = raw.where(F.lit(False)) if first is None else scan_interval(raw, str(first), str(last + timedelta(hours=1)))
    stored = (
        covered.where(F.col("device_name").isNotNull() & F.col("event_type").isNotNull())
        .groupBy(hour_floor("event_time").alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    reason = (
        F.when(hour.isNull() | (F.col("nulls") > 0), "null_key")
        .when((F.minute(hour) != 0) | (F.second(hour) != 0), "not_on_hour")
        .when(F.col("copies") > 1, "duplicate_key")
        .when(F.col("least") < 1, "bad_count")
        .when(F.col("events") != F.coalesce("stored", F.lit(0)), "count_mismatch")
    )
    return per_hour.join(stored, "event_hour", "left").select("event_hour", reason.alias("reason"))


def publish_hours(mart: DataFrame, raw: DataFrame, target: str, blocked_target: str) -> DataFrame:
    """Publish each hour of a device mart that passes its checks, and return what was judged.

    A passing hour replaces all published rows of that hour.  A blocked hour
    keeps its published rows and is stored at ``blocked_target`` with its reason,
    until a later run judges it again.
    """
    spark = mart.sparkSession
    judged = checkpointed(judge_hours(mart, raw))
    hours = judged.where("event_hour is not null")
    dates = sorted(row["day"].isoformat() for row in hours.select(F.to_date("event_hour").alias("day")).distinct().collect())
    replace_hours(spark, hours.where("reason is not null"), blocked_target, hours.select("event_hour"), dates)
    passing = hours.where("reason is null").select("event_hour")
    replace_hours(spark, mart.withColumn("updated_at", F.current_timestamp()), target, passing, dates)
    return judged


def dead_letter_reasons(letters: DataFrame) -> DataFrame:
    """Per (batch_id, payload_format, reason): letters, distinct payloads, first and last stored."""
    return letters.groupBy("batch_id", "payload_format", "reason").agg(
        F.count(F.lit(1)).alias("letters"),
        F.countDistinct("payload").alias("distinct_payloads"),
        F.min("stored_at").alias("first_stored"),
        F.max("stored_at").alias("last_stored"),
    )


def dead_letter_backlog(letters: DataFrame, ledger: DataFrame) -> DataFrame:
    """Letters still waiting for a successful replay, per reason, with failed attempts so far."""
    replayed = ledger.where(F.col("outcome") == "replayed").select("letter_id").dropDuplicates()
    waiting = letters.join(replayed, "letter_id", "left_anti").select("letter_id", "reason", "stored_at")
    failed = (
        ledger.where(F.col("outcome") == "failed").groupBy("letter_id").agg(F.count(F.lit(1)).alias("_failed"))
    )
    return (
        waiting.join(failed, "letter_id", "left")
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("waiting"),
            F.min("stored_at").alias("oldest_stored"),
            F.coalesce(F.sum("_failed"), F.lit(0)).cast("bigint").alias("failed_attempts"),
        )
    )


# A longest run of letters, marks, digits and underscores that no '=' follows.
_VALUE_WORD = r"[\p{L}\p{M}\p{N}_]++(?!=)"


def payload_shape(payload: str) -> Column:
    """A payload with 'x' for every word but the keys of key=value tokens, and single spaces."""
    words = F.regexp_replace(payload, _VALUE_WORD, "x")
    return F.trim(F.regexp_replace(words, r"[ \t\r\n]+", " "))


def refused_payload_shapes(letters: DataFrame, ledger: DataFrame) -> DataFrame:
    """Refused payloads by shape, with those still waiting for a replay and an example."""
    replayed = ledger.where(F.col("outcome") == "replayed").select("letter_id", F.lit(True).alias("_done")).dropDuplicates()
    return (
        letters.join(replayed, "letter_id", "left")
        .groupBy("payload_format", payload_shape("payload").alias("shape"))
        .agg(
            F.count(F.lit(1)).alias("letters"),
            F.count_if(F.col("_done").isNull()).alias("waiting"),
            F.min("stored_at").alias("first_stored"),
            F.max("stored_at").alias("last_stored"),
            F.min("payload").alias("example"),
        )
    )
