"""Reports over the raw events and the hourly marts.

Rollups, shares, spikes, suspicious sources, zero-filled profiles and
device-level summaries.  Each is built from groupBy/window/join primitives so
Catalyst plans partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions.devices import FAULT_TYPES, KNOWN_EVENT_TYPES, THREAT_TYPES, classify_device
from loglake.functions.time import date_of, hour_at, hour_floor, hour_index, hour_instant_utc, hours_between
from loglake.operators.marts import filter_threat_events, threat_candidates
from loglake.session import checkpointed


def rollup_device_stats(hourly: DataFrame, grain: str = "day") -> DataFrame:
    """Sum an hourly device mart by day or calendar month."""
    if grain == "day":
        period = F.to_date("event_hour").alias("event_date")
    elif grain == "month":
        period = F.trunc(F.to_date("event_hour"), "month").alias("month_start")
    else:
        raise ValueError("grain must be 'day' or 'month'")
    return hourly.groupBy(period, "device_name", "event_type").agg(
        F.sum("event_count").cast("bigint").alias("event_count")
    )


def event_type_distribution(logs: DataFrame, grain: str = "hour") -> DataFrame:
    """Count and share of each upper-cased event type per hour or day."""
    if grain == "hour":
        period_col, period = "event_hour", hour_floor("event_time").alias("event_hour")
    elif grain == "day":
        period_col, period = "event_date", date_of("event_time").alias("event_date")
    else:
        raise ValueError("grain must be 'hour' or 'day'")
    counts = (
        logs.where(F.col("event_type").isNotNull())
        .groupBy(period, F.upper("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    # The per-period total is a window over already aggregated rows: one row
    # per (period, type), so each window partition stays small.
    total = F.sum("event_count").over(Window.partitionBy(period_col))
    return counts.withColumn("share", (F.col("event_count") / total).cast("double"))


def event_spikes(
    logs: DataFrame,
    key: str,
    start: str,
    end: str,
    lookback: int = 6,
    factor: int = 3,
    min_count: int = 10,
) -> DataFrame:
    """Hours whose count reaches ``min_count`` and ``factor`` x the mean of the previous hours.

    ``key`` is 'event_type' (upper-cased, NULL left out) or 'device_type'
    (design prefix rules).  Absent hours count as 0: a range frame over the
    hour index sums only the hours present, which is the same thing, so no
    zero-filled grid is built.  The first ``lookback`` hours are skipped.
    """
    if key == "event_type":
        keyed = logs.where(F.col("event_type").isNotNull()).withColumn("_key", F.upper("event_type"))
    elif key == "device_type":
        keyed = logs.withColumn("_key", classify_device("device_name", "design"))
    else:
        raise ValueError("key must be 'event_type' or 'device_type'")
    n_hours = hours_between(start, end)
    counts = keyed.groupBy("_key", hour_index("event_time", start).alias("_idx")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    w = Window.partitionBy("_key").orderBy("_idx").rangeBetween(-lookback, -1)
    prior = F.coalesce(F.sum("event_count").over(w), F.lit(0))
    flagged = counts.withColumn("_prior", prior).where(
        (F.col("_idx") >= lookback)
        & (F.col("_idx") < n_hours)
        & (F.col("event_count") >= min_count)
        # Integer form of count >= factor * prior / lookback.
        & (F.col("event_count") * lookback >= F.col("_prior") * factor)
    )
    return flagged.select(
        hour_at(start, F.col("_idx")).alias("event_hour"),
        F.col("_key").alias(key),
        F.col("event_count"),
        (F.col("_prior") / F.lit(float(lookback))).alias("baseline"),
    )


def suspicious_drop_ips(logs: DataFrame, min_count: int = 10) -> DataFrame:
    """Source addresses with at least ``min_count`` firewall DROP events in an hour."""
    drops = logs.where(
        (classify_device("device_name", "design") == "firewall")
        & (F.upper("event_type") == "DROP")
        & F.col("src_ip").isNotNull()
    )
    return (
        drops.groupBy(hour_floor("event_time").alias("event_hour"), "src_ip")
        .agg(F.count(F.lit(1)).alias("drop_count"))
        .where(F.col("drop_count") >= min_count)
    )


def suspicious_port_access(logs: DataFrame, allowed_ports: DataFrame, min_count: int = 10) -> DataFrame:
    """Hourly hits and distinct sources per (protocol, port) outside the allowed list."""
    allowed = (
        allowed_ports.select(F.upper("protocol").alias("protocol"), F.col("dst_port").cast("int").alias("dst_port"))
        .dropDuplicates()
    )
    rows = logs.where(F.col("protocol").isNotNull() & F.col("dst_port").isNotNull()).select(
        "event_time", F.upper("protocol").alias("protocol"), "dst_port", "src_ip"
    )
    outside = rows.join(allowed, ["protocol", "dst_port"], "left_anti")
    return (
        outside.groupBy(hour_floor("event_time").alias("event_hour"), "protocol", "dst_port")
        .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("src_ip").alias("distinct_sources"))
        .where(F.col("hits") >= min_count)
    )


def hour_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per hour of [start, end), built from the bounds alone."""
    return spark.range(hours_between(start, end)).select(F.col("id").alias("_idx"))


def hourly_traffic_profile(logs: DataFrame, start: str, end: str, idle_max: int = 0) -> DataFrame:
    """Total events for every hour of [start, end), zeros included, with an idle flag."""
    spark = logs.sparkSession
    totals = logs.groupBy(hour_index("event_time", start).alias("_idx")).agg(
        F.count(F.lit(1)).alias("total_events")
    )
    spine = hour_spine(spark, start, end)
    joined = spine.join(totals, "_idx", "left")
    total = F.coalesce(F.col("total_events"), F.lit(0)).cast("bigint")
    return joined.select(
        hour_at(start, F.col("_idx")).alias("event_hour"),
        total.alias("total_events"),
        (total <= idle_max).alias("is_idle"),
    )


def device_fault_stats(logs: DataFrame, types=FAULT_TYPES) -> DataFrame:
    """Daily fault and total counts per lower-cased device name."""
    return (
        logs.where(F.col("device_name").isNotNull())
        .groupBy(date_of("event_time").alias("event_date"), F.lower("device_name").alias("device_name"))
        .agg(
            F.count_if(F.upper("event_type").isin(list(types))).alias("fault_events"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )


_OCTET = r"([0-9]{1,3})"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_subnet(c, prefix: int = 24):
    """'a.b.c.0/24' for a valid dotted IPv4 text, else NULL.

    Valid means four dot-separated parts of 1 to 3 digits, each at most 255.
    """
    if prefix != 24:
        raise ValueError("only /24 ranges are supported")
    parts = [F.regexp_extract(c, _IPV4, i).cast("int") for i in range(1, 5)]
    valid = c.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    subnet = F.concat_ws(".", parts[0].cast("string"), parts[1].cast("string"), parts[2].cast("string"))
    return F.when(valid, F.concat(subnet, F.lit(".0/24")))


def subnet_traffic(logs: DataFrame, prefix: int = 24) -> DataFrame:
    """Hourly events and distinct sources per source /24 range; invalid text groups under NULL.

    Rows are first counted per (hour, address), so the range text is parsed
    once per distinct address and hour rather than once per row; each address
    then appears once per hour, and counting them gives the distinct sources.
    """
    per_source = logs.groupBy(hour_floor("event_time").alias("event_hour"), "src_ip").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_source.groupBy("event_hour", ipv4_subnet(F.col("src_ip"), prefix).alias("subnet")).agg(
        F.sum("_n").cast("bigint").alias("events"), F.count("src_ip").cast("bigint").alias("distinct_sources")
    )


def join_device_lookup(logs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``device_type`` from the device master; misses and NULL names are 'unknown'."""
    master = (
        lookup.select(F.col("device_name").alias("_lookup_name"), F.col("device_type").alias("_lookup_type"))
    )
    joined = logs.join(master, F.lower(logs["device_name"]) == master["_lookup_name"], "left")
    return joined.withColumn("device_type", F.coalesce(F.col("_lookup_type"), F.lit("unknown"))).drop(
        "_lookup_name", "_lookup_type"
    )


def hourly_lookup_type_trend(logs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hourly events per device family taken from the device master table."""
    typed = join_device_lookup(logs.select("event_time", "device_name"), lookup)
    return typed.groupBy(hour_floor("event_time").alias("event_hour"), "device_type").agg(
        F.count(F.lit(1)).alias("total_events")
    )


def device_type_with_fallback(raw: DataFrame) -> DataFrame:
    """The stored family, or the design prefix rules for rows stored without one."""
    stored = raw["device_type"] if "device_type" in raw.columns else F.lit(None).cast("string")
    return raw.select("id", F.coalesce(stored, classify_device("device_name", "design")).alias("device_type"))


def threat_alerts(candidates: DataFrame, min_total: int = 100) -> DataFrame:
    """One alert per hour and source whose threat events, summed over types, reach ``min_total``.

    Feed it the threat mart at threshold 1.
    """
    return (
        candidates.groupBy("event_hour", "src_ip")
        .agg(F.sum("occurrence_count").cast("bigint").alias("threat_events"))
        .where(F.col("threat_events") >= min_total)
    )


def threat_alerts_from_logs(logs: DataFrame, min_total: int = 100) -> DataFrame:
    return threat_alerts(threat_candidates(logs, 1), min_total)


def classify_device_names(logs: DataFrame) -> DataFrame:
    """Each distinct device name with its family under both rule sets."""
    counts = (
        logs.where(F.col("device_name").isNotNull())
        .groupBy("device_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    return counts.select(
        "device_name",
        classify_device("device_name", "shipped").alias("shipped_type"),
        classify_device("device_name", "design").alias("design_type"),
        "event_count",
    )


def unlisted_devices(logs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lower-cased device names that send events but are missing from the master table."""
    master = lookup.select("device_name").dropDuplicates()
    named = logs.where(F.col("device_name").isNotNull()).select(
        F.lower("device_name").alias("device_name"), "event_time"
    )
    per_device = named.groupBy("device_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return per_device.join(master, "device_name", "left_anti")


def device_type_drift(logs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Devices whose stored family disagrees with the family in the master table.

    Newer loads store a family per row; when it differs from the master
    table, either the master or the loader is stale, and family reports would
    split one device over two families.  Rows are counted per (device, stored
    family) before the join, so one row per pair meets the master table.
    """
    stored = logs.where(
        F.col("device_name").isNotNull() & F.col("device_type").isNotNull() & (F.trim("device_type") != "")
    )
    per_pair = stored.groupBy(
        F.lower("device_name").alias("device_name"), F.lower(F.trim("device_type")).alias("stored_type")
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    master = (
        lookup.select("device_name", F.lower("device_type").alias("master_type")).dropDuplicates()
    )
    return per_pair.join(master, "device_name").where(~F.col("stored_type").eqNullSafe(F.col("master_type"))).select(
        "device_name", "stored_type", "master_type", "event_count", "first_seen", "last_seen"
    )


def hourly_protocol_port_mix(logs: DataFrame, allowed_ports: DataFrame) -> DataFrame:
    """Events and distinct sources per hour, protocol and destination port.

    The input of port-level capacity planning: every pair that carries
    traffic, flagged whether the allow list permits it and whether the port is
    a valid one (1-65535).  Counting runs before the join, so the allow list
    meets one row per (hour, protocol, port).
    """
    rows = logs.where(F.col("protocol").isNotNull() & F.col("dst_port").isNotNull())
    counts = rows.groupBy(
        hour_floor("event_time").alias("event_hour"), F.upper("protocol").alias("protocol"), "dst_port"
    ).agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct("src_ip").alias("distinct_sources"))
    allowed = (
        allowed_ports.select(
            F.upper("protocol").alias("protocol"),
            F.col("dst_port").cast("int").alias("dst_port"),
            F.lit(True).alias("_allowed"),
        ).dropDuplicates()
    )
    return counts.join(allowed, ["protocol", "dst_port"], "left").select(
        "event_hour",
        "protocol",
        "dst_port",
        "event_count",
        "distinct_sources",
        F.coalesce("_allowed", F.lit(False)).alias("is_allowed"),
        F.col("dst_port").between(1, 65535).alias("port_in_range"),
    )


def unexpected_event_types(logs: DataFrame, known=KNOWN_EVENT_TYPES) -> DataFrame:
    """Upper-cased event types outside the known vocabulary."""
    rows = logs.where(F.col("event_type").isNotNull()).withColumn("event_type", F.upper("event_type"))
    return (
        rows.where(~F.col("event_type").isin(list(known)))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct(F.lower("device_name")).alias("device_count"))
    )


def port_scan_sources(logs: DataFrame, min_ports: int = 50) -> DataFrame:
    """Sources touching at least ``min_ports`` distinct destination ports within an hour.

    Ports are counted first: (hour, source, port) has at most 65,536 ports per
    key, so that shuffle stays small even for a source holding a large share
    of the rows.  Distinct targets, whose count is unbounded, are then counted
    only for the few sources that reach the threshold.
    """
    rows = logs.where(F.col("src_ip").isNotNull() & F.col("dst_port").isNotNull()).select(
        hour_floor("event_time").alias("event_hour"), "src_ip", "dst_port", "dst_ip"
    )
    per_port = rows.groupBy("event_hour", "src_ip", "dst_port").agg(F.count(F.lit(1)).alias("_n"))
    scanners = (
        per_port.groupBy("event_hour", "src_ip")
        .agg(F.count(F.lit(1)).alias("distinct_ports"), F.sum("_n").alias("events"))
        .where(F.col("distinct_ports") >= min_ports)
    )
    scanners = checkpointed(scanners)
    keys = scanners.select("event_hour", "src_ip")
    targets = (
        rows.join(keys, ["event_hour", "src_ip"], "left_semi")
        .groupBy("event_hour", "src_ip")
        .agg(F.countDistinct("dst_ip").alias("distinct_targets"))
    )
    return scanners.join(targets, ["event_hour", "src_ip"], "left").select(
        "event_hour",
        "src_ip",
        "distinct_ports",
        F.coalesce("distinct_targets", F.lit(0)).cast("bigint").alias("distinct_targets"),
        F.col("events").cast("bigint").alias("events"),
    )


def device_silence_hours(logs: DataFrame, lookup: DataFrame, start: str, end: str) -> DataFrame:
    """(device_name, event_hour) for every listed device and hour of [start, end) with no events.

    Built from the gaps between a device's active hours, so the work is
    proportional to active hours plus the answer, with no device x hour grid.
    """
    n_hours = hours_between(start, end)
    names = lookup.select("device_name").dropDuplicates()
    active = (
        logs.where(F.col("device_name").isNotNull())
        .select(F.lower("device_name").alias("device_name"), hour_index("event_time", start).alias("_idx"))
        .where((F.col("_idx") >= 0) & (F.col("_idx") < n_hours))
        .join(names, "device_name", "left_semi")
        .dropDuplicates()
    )
    # Sentinels just outside the span bound every device's first and last gap.
    sentinels = names.select("device_name", F.lit(-1).cast("bigint").alias("_idx")).unionByName(
        names.select("device_name", F.lit(n_hours).cast("bigint").alias("_idx"))
    )
    marks = active.unionByName(sentinels)
    w = Window.partitionBy("device_name").orderBy("_idx")
    gaps = marks.withColumn("_prev", F.lag("_idx").over(w)).where(F.col("_idx") - F.col("_prev") > 1)
    silent = gaps.select(
        "device_name", F.explode(F.sequence(F.col("_prev") + 1, F.col("_idx") - 1)).alias("_idx")
    )
    return silent.select("device_name", hour_at(start, F.col("_idx")).alias("event_hour"))


EVENT_IDENTITY = (
    "event_time",
    "device_name",
    "event_type",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "protocol",
)


def repeated_event_counts(logs: DataFrame) -> DataFrame:
    """Per hour, rows minus distinct events (all eight fields equal, NULL equal to NULL)."""
    per_event = logs.groupBy(*EVENT_IDENTITY).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_event.groupBy(hour_floor("event_time").alias("event_hour"))
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"))
        .where(F.col("repeated_rows") > 0)
    )


def is_late(created_col: str = "created_at", time_col: str = "event_time", grace_hours: int = 2):
    """A row is late when stored more than ``grace_hours`` after the start of its event hour (UTC)."""
    deadline = hour_instant_utc(time_col) + F.make_dt_interval(F.lit(0), F.lit(grace_hours), F.lit(0), F.lit(0))
    return F.col(created_col) > deadline


def late_arrivals_by_load(raw: DataFrame, grace_hours: int = 2) -> DataFrame:
    """Per load: rows, late rows and the event-time range."""
    return raw.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_late(grace_hours=grace_hours)).alias("late_rows"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )


def late_hours(raw: DataFrame, grace_hours: int = 2) -> DataFrame:
    """Hours that rows reached after their hourly run: late rows and the latest arrival."""
    return (
        raw.where(is_late(grace_hours=grace_hours))
        .groupBy(hour_floor("event_time").alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("created_at").alias("latest_arrival"))
    )


def normalize_case(logs: DataFrame) -> DataFrame:
    """Lower-case device names, upper-case event types and protocols; other columns unchanged."""
    out = logs
    for name, fn in (("device_name", F.lower), ("event_type", F.upper), ("protocol", F.upper)):
        if name in logs.columns:
            out = out.withColumn(name, fn(name))
    return out


def threat_events_only(logs: DataFrame, types=THREAT_TYPES) -> DataFrame:
    return filter_threat_events(logs, types)


# Counts that one task turns into all of their subtotals.
COUNTS_PER_TASK = 50_000


def dashboard_totals(logs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Events and distinct sources by day, site, family and event type, with every subtotal.

    A NULL dimension stands for all of its values; missing ones are 'unknown'.
    Events are counted per source first, and all counts of a source come to one
    task.  There each subtotal sees the source once, so only finished counts of
    sources move again.
    """
    devices = lookup.select(F.col("device_name").alias("_name"), "site", F.col("device_type").alias("_family"))
    rows = logs.select("event_time", F.lower("device_name").alias("_name"), "event_type", "src_ip").join(devices, "_name", "left")
    unknown = F.lit("unknown")
    counts = rows.groupBy(
        F.to_date("event_time").alias("event_date"),
        F.coalesce("site", unknown).alias("site"),
        F.coalesce("_family", unknown).alias("device_type"),
        F.coalesce(F.upper("event_type"), unknown).alias("event_type"),
        "src_ip",
    ).agg(F.count(F.lit(1)).alias("n"))
    counts = checkpointed(counts)
    by_source = counts.repartition(counts.sparkSession.sparkContext.defaultParallelism + counts.count() // COUNTS_PER_TASK, "src_ip")
    names = ["event_date", "site", "device_type", "event_type"]
    # Each bit of a grouping's number leaves out one dimension.
    levels = by_source.withColumn("grouping", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))))
    kept = [F.when(F.col("grouping").bitwiseAND(1 << bit) == 0, F.col(name)).alias(name) for bit, name in enumerate(names)]
    per_source = levels.select("grouping", *kept, "src_ip", "n").groupBy("grouping", *names, "src_ip").agg(F.sum("n").alias("n"))
    return per_source.groupBy("grouping", *names).agg(
        F.sum("n").alias("total_events"), F.count("src_ip").alias("distinct_sources")
    ).drop("grouping")
