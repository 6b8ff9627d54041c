"""Incidents that span hours: attack episodes, device outages and guessed passwords.

An incident depends on the order of events of one source or device, and a single
source can send a large part of all rows.  So no step sorts the rows of a source:
they are first aggregated per slice of time, which happens before the shuffle,
and the slices are put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.time import ntz, seconds_of, whole_seconds
from loglake.operators.marts import filter_threat_events

# Failure and recovery event types of each kind of outage.
OUTAGE_KINDS = {"port": ("PORT_DOWN", "PORT_UP"), "process": ("PROCESS_STOP", "PROCESS_START")}


def _named_sources(logs: DataFrame) -> DataFrame:
    """Rows whose source address is known; a NULL or empty one names no source."""
    return logs.where(F.col("src_ip") != "")


def threat_episodes(logs: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Threat events of one source with less than ``quiet_minutes`` between them, as one row per episode.

    Events of the same slice of ``quiet_minutes`` always belong together, so an
    episode is a chain of slices: a slice starts a new one when its first event
    is ``quiet_minutes`` or more after the last event of the slice before it.
    """
    events = _named_sources(filter_threat_events(logs)).select(
        "src_ip",
        F.floor(seconds_of("event_time") / (60 * quiet_minutes)).alias("slice"),
        "event_time",
        F.upper("event_type").alias("event_type"),
        F.lower("device_name").alias("device_name"),
    )
    cells = events.groupBy("src_ip", "slice", "event_type", "device_name").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events")
    )
    slices = cells.groupBy("src_ip", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("src_ip").orderBy("slice")
    quiet = F.make_dt_interval(mins=F.lit(quiet_minutes))
    before = F.lag("last").over(in_order)
    slices = slices.withColumn("opens", F.when(before.isNull() | (F.col("first") - before >= quiet), F.col("first")))
    started = slices.select("src_ip", "slice", F.last("opens", ignorenulls=True).over(in_order).alias("episode_start"))
    return (
        cells.join(started, ["src_ip", "slice"])
        .groupBy("src_ip", "episode_start")
        .agg(
            F.max("last").alias("episode_end"),
            F.sum("events").alias("threat_events"),
            F.countDistinct("event_type").alias("event_types"),
            F.countDistinct("device_name").alias("devices"),
        )
    )


def device_outages(logs: DataFrame) -> DataFrame:
    """Failures of a device up to their recovery: one row per outage, its end NULL while it lasts.

    Failures without a recovery between them are one outage.  At equal times
    failures come before recoveries, so an outage can last no time at all.
    Outages are formed per device and day; only the first and last of a day can
    go on in another one, and only these are ordered per device.
    """
    event_type = F.upper("event_type")
    kind, failed = F.lit(None).cast("string"), F.lit(False)
    for name, (failure, recovery) in OUTAGE_KINDS.items():
        kind = F.when(event_type.isin(failure, recovery), F.lit(name)).otherwise(kind)
        failed = failed | (event_type == failure)
    moments = (
        logs.where("device_name is not null")
        .select(F.lower("device_name").alias("device_name"), kind.alias("kind"), "event_time", failed.alias("failed"))
        .where("kind is not null")
        .groupBy("device_name", "kind", "event_time")
        .agg(F.count_if("failed").alias("faults"), F.bool_or(~F.col("failed")).alias("recovers"))
    )
    # A stretch is what happens up to a recovery; the first one of a day has number 0.
    device = ["device_name", "kind"]
    earlier = Window.partitionBy(*device, F.to_date("event_time")).orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        moments.withColumn("stretch", F.coalesce(F.count_if("recovers").over(earlier), F.lit(0)))
        .groupBy(*device, F.to_date("event_time").alias("day"), "stretch")
        .agg(
            F.min(F.when(F.col("faults") > 0, F.col("event_time"))).alias("outage_start"),
            F.min(F.when(F.col("recovers"), F.col("event_time"))).alias("outage_end"),
            F.sum("faults").alias("fault_events"),
        )
    )
    at_border = (F.col("stretch") == 0) | F.col("outage_end").isNull()
    in_order = Window.partitionBy(*device).orderBy("day", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    joined = (
        stretches.where(at_border)
        .withColumn("outage", F.coalesce(F.count("outage_end").over(in_order), F.lit(0)))
        .groupBy(*device, "outage")
        .agg(F.min("outage_start").alias("outage_start"), F.min("outage_end").alias("outage_end"), F.sum("fault_events").alias("fault_events"))
        .drop("outage")
    )
    outages = stretches.where(~at_border).drop("day", "stretch").unionByName(joined).where("fault_events > 0")
    length = whole_seconds(F.col("outage_end") - F.col("outage_start"))
    return outages.select(*device, "outage_start", "outage_end", "fault_events", length.alias("outage_seconds"))


def logins_after_failures(logs: DataFrame) -> DataFrame:
    """Successful logins whose source failed to log in during the hour before.

    A failure counts for all successes later than itself and up to an hour
    later.  It adds to a running count when it happens and leaves it an hour
    later, so successes and failures are never paired.  The count runs per
    source and hour; failures are carried into the hour after their own.
    """
    logs = _named_sources(logs)
    hour = F.make_dt_interval(hours=F.lit(1))
    slot = F.floor(seconds_of("event_time") / 3600)
    failures = (
        logs.where(F.upper("event_type") == "LOGIN_FAIL")
        .groupBy("src_ip", "event_time", F.lower("device_name").alias("device_name"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("*", F.explode(F.array(slot, slot + 1)).alias("slot"))
    )
    # A device counts from its failure until an hour has passed, or until its next failure takes over.
    following = F.lead("event_time").over(Window.partitionBy("src_ip", "slot", "device_name").orderBy("event_time"))
    failures = failures.withColumn("until", F.least(following, F.col("event_time") + hour))
    device = F.col("device_name").isNotNull().cast("bigint")
    changes = failures.select(
        "src_ip",
        "slot",
        F.inline(
            F.array(
                F.struct(F.col("event_time").alias("at"), F.col("n").alias("logins"), device.alias("devices")),
                F.struct((F.col("event_time") + hour).alias("at"), (-F.col("n")).alias("logins"), F.lit(0).cast("bigint").alias("devices")),
                F.struct(F.col("until").alias("at"), F.lit(0).cast("bigint").alias("logins"), (-device).alias("devices")),
            )
        ),
    )
    successes = logs.where(F.upper("event_type") == "LOGIN_SUCCESS")
    asked = successes.select("src_ip", slot.alias("slot"), F.col("event_time").alias("at")).distinct()
    moments = changes.withColumn("asked", F.lit(False)).unionByName(
        asked.select("*", *(F.lit(0).cast("bigint").alias(name) for name in ("logins", "devices")), F.lit(True).alias("asked"))
    )
    moments = moments.groupBy("src_ip", "slot", "at").agg(
        F.sum("logins").alias("logins"), F.sum("devices").alias("devices"), F.bool_or("asked").alias("asked")
    )
    before = Window.partitionBy("src_ip", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = moments.select(
        "src_ip",
        F.col("at").alias("event_time"),
        "asked",
        F.sum("logins").over(before).alias("failed_logins"),
        F.sum("devices").over(before).alias("failed_devices"),
    ).where("asked and failed_logins > 0")
    return successes.join(counted, ["src_ip", "event_time"]).select(
        "id", "event_time", "device_name", "src_ip", "failed_logins", "failed_devices"
    )


def device_availability(outages: DataFrame, lookup: DataFrame, start: str, end: str) -> DataFrame:
    """Downtime of every listed device on each day of [start, end), from its outages.

    An outage is split at midnight, and one without an end lasts until ``end``.
    Time that several outages cover counts once.
    """
    day = F.make_dt_interval(days=F.lit(1))
    days = F.sequence(F.to_date("outage_start"), F.to_date("until"))
    lasting = outages.withColumn("until", F.coalesce("outage_end", ntz(end)))
    parts = lasting.select("device_name", "outage_start", "until", F.explode(days).alias("event_date"))
    midnight = F.col("event_date").cast("timestamp_ntz")
    parts = parts.select(
        "device_name",
        "event_date",
        (F.to_date("outage_start") == F.col("event_date")).alias("starts"),
        F.greatest("outage_start", midnight).alias("first"),
        F.least("until", midnight + day).alias("last"),
    )
    # Each part adds what lies behind all parts that began before it.
    earlier = Window.partitionBy("device_name", "event_date").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("first", F.max("last").over(earlier))
    added = F.greatest(F.col("last") - begin, F.make_dt_interval())
    down = parts.withColumn("added", added).groupBy("device_name", "event_date").agg(
        F.count_if("starts").alias("started"), whole_seconds(F.sum("added")).alias("down")
    )
    listed = lookup.select("device_name", F.explode(F.sequence(F.to_date(ntz(start)), F.date_sub(F.to_date(ntz(end)), 1))).alias("event_date"))
    down_seconds = F.coalesce("down", F.lit(0)).cast("bigint")
    return listed.join(down, ["device_name", "event_date"], "left").select(
        "event_date",
        "device_name",
        F.coalesce("started", F.lit(0)).alias("outages_started"),
        down_seconds.alias("down_seconds"),
        (1 - down_seconds / 86400).alias("availability"),
    )
