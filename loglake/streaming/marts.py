"""Event-time marts and alerts kept current from the raw event stream.

Every trigger counts its own rows and stores the counts in partitions of its
own; the hours it touched are then summed over all triggers and published.  A
replayed trigger overwrites its partitions, so nothing counts twice, and a
late row is added whenever it comes, whatever the clocks of other devices say.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.functions.devices import THREAT_TYPES
from loglake.operators.marts import rank_top
from loglake.plans.refresh import upsert_mart
from loglake.plans.storage import replace_hours, write_partitions
from loglake.session import checkpointed
from loglake.sources.tables import read_if_exists
from loglake.streaming.common import counted_rows


# Counts of a date are summed up once this many triggers have added to them.
MERGE_AFTER = 16


def _stored_counts(spark: SparkSession, counts_target: str, dates: list[str]) -> DataFrame:
    """All counts of the dates: the latest sums of each and those of the triggers since."""
    days = [F.lit(date).cast("date") for date in dates]
    counts = spark.read.parquet(counts_target).where(F.col("event_date").isin(days))
    sums = read_if_exists(spark, f"{counts_target}_sums")
    if sums is None:
        return counts
    sums = sums.where(F.col("event_date").isin(days))
    latest = {row[0]: row[1] for row in sums.groupBy("event_date").agg(F.max("trigger")).collect()}
    # Literal conditions on the partition columns, so that summed triggers are not read again.
    old = reduce(or_, ((F.col("event_date") == day) & (F.col("trigger") <= last) for day, last in latest.items()), F.lit(False))
    newest = reduce(or_, ((F.col("event_date") == day) & (F.col("trigger") == last) for day, last in latest.items()), F.lit(False))
    return counts.where(~old).unionByName(sums.where(newest))


def _keep_counts(rows: DataFrame, keys: list[str], value: str, counts_target: str, checkpoint: str,
                 publish: Callable, trigger: dict | None) -> StreamingQuery:
    """Count ``rows`` by ``keys`` over all triggers.

    After each trigger ``publish(totals, hours, dates, batch_id)`` gets the
    full counts of the hours that the trigger touched.  Counts of a date that
    come from ``MERGE_AFTER`` triggers are summed up, so that a trigger's work
    does not grow with the number of triggers before it.  The sums leave out the
    running trigger, which may be repeated after a failure.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(value))
        counts = checkpointed(
            counts.select("*", F.to_date("event_hour").alias("event_date"), F.lit(batch_id).cast("bigint").alias("trigger"))
        )
        dates = sorted(row[0].isoformat() for row in counts.select("event_date").distinct().collect())
        if not dates:
            return
        write_partitions(counts, counts_target, ["event_date", "trigger"])
        hours = checkpointed(counts.select("event_hour").distinct())
        stored = _stored_counts(spark, counts_target, dates)
        totals = stored.join(hours, "event_hour", "left_semi").groupBy(*keys).agg(F.sum(value).alias(value))
        publish(totals, hours, dates, batch_id)
        triggers = stored.select("event_date", "trigger").distinct().groupBy("event_date").count()
        full = [row["event_date"] for row in triggers.where(F.col("count") > MERGE_AFTER).collect()]
        if full:
            earlier = stored.where(F.col("event_date").isin([F.lit(day) for day in full]) & (F.col("trigger") < batch_id))
            sums = earlier.groupBy("event_date", *keys).agg(F.sum(value).alias(value))
            sums = sums.withColumn("trigger", F.lit(batch_id - 1).cast("bigint"))
            write_partitions(sums, f"{counts_target}_sums", ["event_date", "trigger"])

    writer = rows.select(*keys).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_hourly_device_stats(events: DataFrame, target: str, checkpoint: str, start: str, end: str,
                               delay: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Keep the device activity mart at ``target`` current by event time."""
    rows = counted_rows(events, start, end, delay).where("device_name is not null and event_type is not null")
    rows = rows.select("event_hour", F.lower("device_name").alias("device_name"), F.upper("event_type").alias("event_type"))
    keys = ["event_hour", "device_name", "event_type"]

    def publish(totals, hours, dates, batch_id):
        upsert_mart(totals.sparkSession, totals, target, keys, ["event_count"])

    return _keep_counts(rows, keys, "event_count", f"{target}_by_trigger", checkpoint, publish, trigger)


def _threat_rows(events: DataFrame, start: str, end: str, delay: str, types) -> DataFrame:
    rows = counted_rows(events, start, end, delay).where("src_ip is not null")
    rows = rows.select("event_hour", "src_ip", F.upper("event_type").alias("event_type"))
    return rows.where(F.col("event_type").isin(list(types)))


def stream_threat_candidates(events: DataFrame, target: str, checkpoint: str, start: str, end: str,
                             delay: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Keep the threat candidate mart (threshold 1) at ``target`` current by event time."""
    keys = ["event_hour", "src_ip", "event_type"]

    def publish(totals, hours, dates, batch_id):
        upsert_mart(totals.sparkSession, totals, target, keys, ["occurrence_count"])

    rows = _threat_rows(events, start, end, delay, THREAT_TYPES)
    return _keep_counts(rows, keys, "occurrence_count", f"{target}_by_trigger", checkpoint, publish, trigger)


def stream_top_talkers(events: DataFrame, target: str, counts_target: str, checkpoint: str, start: str,
                       end: str, k: int = 10, delay: str = "10 minutes",
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly top-k ranking at ``target`` current.

    Every hour a trigger touched is ranked anew from the counts in
    ``counts_target``, so an address that fell out of the top k loses its row.
    """

    def publish(totals, hours, dates, batch_id):
        replace_hours(totals.sparkSession, rank_top(totals, "event_hour", k), target, hours, dates)

    rows = counted_rows(events, start, end, delay).where("src_ip is not null")
    return _keep_counts(rows, ["event_hour", "src_ip"], "event_count", counts_target, checkpoint, publish, trigger)


def stream_threat_alerts(events: DataFrame, target: str, checkpoint: str, start: str, end: str,
                         min_total: int = 100, delay: str = "10 minutes", types=THREAT_TYPES,
                         trigger: dict | None = None) -> StreamingQuery:
    """Raise one alert per hour and source once its threat events reach ``min_total``.

    An alert row is added the first time its key reaches the threshold and
    keeps that trigger in ``alerted_batch``; later triggers only refresh its
    ``threat_events``.  A replayed trigger finds its own alerts and keeps their
    first batch, so no alert is raised twice.
    """

    def publish(totals, hours, dates, batch_id):
        spark = totals.sparkSession
        reached = totals.where(F.col("event_count") >= min_total)
        reached = reached.select("event_hour", "src_ip", F.col("event_count").alias("_new"))
        current = read_if_exists(spark, target)
        if current is None:
            current = spark.createDataFrame(
                [], "event_hour timestamp_ntz, src_ip string, threat_events bigint, alerted_batch bigint"
            )
        else:
            current = current.where(F.col("event_date").isin([F.lit(d).cast("date") for d in dates])).drop(
                "event_date"
            )
        merged = current.join(reached, ["event_hour", "src_ip"], "full").select(
            "event_hour",
            "src_ip",
            F.coalesce("_new", "threat_events").cast("bigint").alias("threat_events"),
            F.coalesce(F.col("alerted_batch"), F.lit(batch_id)).cast("bigint").alias("alerted_batch"),
        )
        write_partitions(checkpointed(merged.withColumn("event_date", F.to_date("event_hour"))), target, ["event_date"])

    rows = _threat_rows(events, start, end, delay, types)
    return _keep_counts(rows, ["event_hour", "src_ip"], "event_count", f"{target}_by_trigger", checkpoint, publish, trigger)


SEVERE_TYPES = ("PROCESS_STOP",)
SEVERE_PREFIX = "server-"


def critical_events(events: DataFrame, types=SEVERE_TYPES, device_prefix: str = SEVERE_PREFIX) -> DataFrame:
    """Severe events: the given event types on devices whose lower-cased name has the prefix."""
    return events.where(
        F.upper("event_type").isin(list(types)) & F.lower("device_name").startswith(device_prefix)
    ).select("id", "event_time", "device_name", "event_type", "src_ip")


def stream_critical_events(events: DataFrame, target: str, checkpoint: str, types=SEVERE_TYPES,
                           device_prefix: str = SEVERE_PREFIX, trigger: dict | None = None) -> StreamingQuery:
    """Append severe events to the alert table as they arrive, with no wait for late data.

    The file sink commits each trigger once in its log, so every event is
    alerted exactly once across restarts.
    """
    alerts = critical_events(events, types, device_prefix)
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()
