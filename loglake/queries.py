"""Runnable reports and jobs over a folder of input tables.

Each function takes ``(spark, folder)``: the folder holds the input parquet
tables (``network_logs``, ``log_lines``, ...).  Reports return a DataFrame.
Jobs write their tables under a new folder inside the session's shared
checkpoint folder and return what they wrote, read back.  The default period
is the week the event tables cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.time import ntz
from loglake.operators import analytics, approx, incidents, marts, topology
from loglake.operators.partitioning import spread_rows
from loglake.plans import  refresh, tiering
from loglake.plans.compaction import compact_raw
from loglake.plans.quality import publish_hours, publish_if_clean
from loglake.plans.storage import append_raw, write_loads, write_partitions
from loglake.schemas import DEAD_LETTERS, EVENT_COLUMNS, EVENT_FIELDS, MART_KEYS, MART_VALUES, REPLAY_LEDGER
from loglake.session import run_dir
from loglake.sources.tables import read_if_exists, read_raw_table, read_table

# The week covered by the event tables: [start, end), zone-less.
SPAN_START = "2026-02-26 00:00:00"
SPAN_END = "2026-03-05 00:00:00"

# The run interval the design documents use for one-bucket marts.
INTERVAL_START = "2026-02-27 00:00:00"
INTERVAL_END = "2026-03-02 00:00:00"


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "network_logs")


def _span(spark: SparkSession, folder: str) -> DataFrame:
    return marts.scan_interval(_logs(spark, folder), SPAN_START, SPAN_END)


# -- hourly marts ------------------------------------------------------------


def _write_mart(spark, name, computed):
    """Write one mart for the span's hours into a new table and return it as stored."""
    root = run_dir(spark, name)
    result = refresh.write_marts(spark, {name: computed}, root, refresh.interval_hours(spark, SPAN_START, SPAN_END))
    if result.failed:
        raise RuntimeError(f"mart write failed: {result.failed}")
    columns = [*MART_KEYS[name], *MART_VALUES[name]]
    # A period without rows leaves no file to take the schema from.
    stored = read_if_exists(spark, f"{root}/{name}")
    return (computed.limit(0) if stored is None else stored).select(*columns)


def hourly_device_stats(spark, folder):
    return _write_mart(spark, "hourly_device_stats", marts.hourly_device_stats(_span(spark, folder)))


def threat_candidates(spark, folder):
    return _write_mart(spark, "threat_candidates", marts.threat_candidates(_span(spark, folder), 1))


def threat_candidates_min10(spark, folder):
    return marts.threat_candidates(_span(spark, folder), 10)


def hourly_device_type_trend(spark, folder):
    computed = marts.hourly_device_type_trend(_span(spark, folder), "shipped")
    return _write_mart(spark, "hourly_device_type_trend", computed)


def hourly_device_type_trend_design(spark, folder):
    return marts.hourly_device_type_trend(_span(spark, folder), "design")


def hourly_source_counts(spark, folder):
    return marts.hourly_source_counts(_span(spark, folder))


def hourly_top_talkers(spark, folder):
    return _write_mart(spark, "hourly_top_talkers", marts.hourly_top_talkers(_span(spark, folder)))


def daily_top_talkers(spark, folder):
    return marts.daily_top_talkers(_span(spark, folder))


def interval_device_stats(spark, folder):
    return marts.interval_device_stats(_logs(spark, folder), INTERVAL_START, INTERVAL_END)


def interval_threat_candidates(spark, folder):
    return marts.interval_threat_candidates(_logs(spark, folder), INTERVAL_START, INTERVAL_END, 10)


def interval_device_type_trend(spark, folder):
    return marts.interval_device_type_trend(_logs(spark, folder), INTERVAL_START, INTERVAL_END, "design")


def interval_top_talkers(spark, folder):
    return marts.interval_top_talkers(_logs(spark, folder), INTERVAL_START, INTERVAL_END)


def scan_interval(spark, folder):
    rows = marts.scan_interval(_logs(spark, folder), "2026-03-01 00:00:00", "2026-03-02 00:00:00")
    return rows.select(*EVENT_COLUMNS)


# -- reports -----------------------------------------------------------------


def rollup_device_stats_daily(spark, folder):
    return analytics.rollup_device_stats(marts.hourly_device_stats(_span(spark, folder)), "day")


def rollup_device_stats_monthly(spark, folder):
    return analytics.rollup_device_stats(marts.hourly_device_stats(_span(spark, folder)), "month")


def event_type_distribution_hourly(spark, folder):
    return analytics.event_type_distribution(_span(spark, folder), "hour")


def event_type_distribution_daily(spark, folder):
    return analytics.event_type_distribution(_span(spark, folder), "day")


def event_spikes_by_type(spark, folder):
    return analytics.event_spikes(_span(spark, folder), "event_type", SPAN_START, SPAN_END)


def event_spikes_by_family(spark, folder):
    return analytics.event_spikes(_span(spark, folder), "device_type", SPAN_START, SPAN_END)


def suspicious_drop_ips(spark, folder):
    return analytics.suspicious_drop_ips(_span(spark, folder), 10)


def suspicious_port_access(spark, folder):
    return analytics.suspicious_port_access(_span(spark, folder), read_table(spark, folder, "allowed_ports"), 10)


def hourly_traffic_profile(spark, folder):
    return analytics.hourly_traffic_profile(_span(spark, folder), SPAN_START, SPAN_END)


def device_fault_stats(spark, folder):
    return analytics.device_fault_stats(_span(spark, folder))


def subnet_traffic(spark, folder):
    return analytics.subnet_traffic(_span(spark, folder))


def threat_alerts(spark, folder):
    """Alerts for hours and sources with at least 100 threat events, also written to an alert table."""
    alerts = analytics.threat_alerts_from_logs(_span(spark, folder), 100)
    target = run_dir(spark, "threat_alerts")
    out = alerts.withColumn("event_date", F.to_date("event_hour"))
    out.write.mode("overwrite").partitionBy("event_date").parquet(target)
    # An hour range with no alerts writes no data files; the schema keeps it readable.
    return spark.read.schema(out.schema).parquet(target).select("event_hour", "src_ip", "threat_events")


def hourly_lookup_type_trend(spark, folder):
    return analytics.hourly_lookup_type_trend(_span(spark, folder), read_table(spark, folder, "device_lookup"))


def device_type_with_fallback(spark, folder):
    return analytics.device_type_with_fallback(_logs(spark, folder))


def unlisted_devices(spark, folder):
    return analytics.unlisted_devices(_span(spark, folder), read_table(spark, folder, "device_lookup"))


def device_type_drift(spark, folder):
    return analytics.device_type_drift(_span(spark, folder), read_table(spark, folder, "device_lookup"))


def hourly_protocol_port_mix(spark, folder):
    return analytics.hourly_protocol_port_mix(_span(spark, folder), read_table(spark, folder, "allowed_ports"))


def unexpected_event_types(spark, folder):
    return analytics.unexpected_event_types(_span(spark, folder))


def port_scan_sources(spark, folder):
    return analytics.port_scan_sources(_span(spark, folder), 50)


def device_silence_hours(spark, folder):
    return analytics.device_silence_hours(
        _span(spark, folder), read_table(spark, folder, "device_lookup"), SPAN_START, SPAN_END
    )


def repeated_event_counts(spark, folder):
    return analytics.repeated_event_counts(_span(spark, folder))


def late_arrivals_by_load(spark, folder):
    return analytics.late_arrivals_by_load(_logs(spark, folder))


def classify_devices(spark, folder):
    return analytics.classify_device_names(_logs(spark, folder))


def normalize_case(spark, folder):
    return analytics.normalize_case(_logs(spark, folder).select("id", "device_name", "event_type", "protocol"))


def forecast_device_type_volume(spark, folder):
    from loglake.operators.forecast import forecast_hourly_volume

    return forecast_hourly_volume(_span(spark, folder), SPAN_START, SPAN_END)


# -- incidents ---------------------------------------------------------------


def threat_topology(spark, folder):
    """Groups of addresses that threat events connect."""
    return topology.threat_topology(_span(spark, folder))


def isolation_ranges(spark, folder):
    """Address ranges that concentrate threat events, with the traffic that blocking them would cut off."""
    return topology.isolation_ranges(_span(spark, folder))


def threat_episodes(spark, folder):
    """Attacks per source, separated by half an hour of quiet."""
    return incidents.threat_episodes(_span(spark, folder))


def device_outages(spark, folder):
    """Port and process failures with the recovery that ended them."""
    return incidents.device_outages(_span(spark, folder))


def logins_after_failures(spark, folder):
    """Logins that may follow from guessed passwords."""
    return incidents.logins_after_failures(_span(spark, folder))


def device_availability_daily(spark, folder):
    """Downtime and availability of every listed device per day."""
    outages = incidents.device_outages(_span(spark, folder))
    return incidents.device_availability(outages, read_table(spark, folder, "device_lookup"), SPAN_START, SPAN_END)


def dashboard_totals(spark, folder):
    """Totals and all subtotals for dashboards, as stored in their mart."""
    target = run_dir(spark, "dashboard_totals")
    totals = analytics.dashboard_totals(_span(spark, folder), read_table(spark, folder, "device_lookup"))
    totals.write.parquet(target)
    return spark.read.schema(totals.schema).parquet(target)


# -- sketches ----------------------------------------------------------------


def approx_distinct_sources_hourly(spark, folder):
    return approx.approx_distinct_sources_hourly(_span(spark, folder))


def approx_distinct_sources_daily(spark, folder):
    """Distinct sources per day, merged from the hourly sketches instead of rescanning the rows."""
    return approx.merge_source_sketches(approx.hourly_source_sketches(_span(spark, folder)))


def approx_source_count_quantiles(spark, folder):
    return approx.source_count_quantiles(_span(spark, folder))


def approx_heavy_hitters_daily(spark, folder):
    return approx.heavy_hitters_daily(_span(spark, folder), 0.01)


# -- export ------------------------------------------------------------------


# -- parsing and ingest -------------------------------------------------------


def dead_letter_reasons(spark, folder):
    from loglake.plans.quality import dead_letter_reasons as report

    return report(read_table(spark, folder, "dead_letters"))


def dead_letter_backlog(spark, folder):
    from loglake.plans.quality import dead_letter_backlog as report

    return report(read_table(spark, folder, "dead_letters"), read_table(spark, folder, "replay_ledger"))


def refused_payload_shapes(spark, folder):
    """Which formats of refused payloads are the most common."""
    from loglake.plans.quality import refused_payload_shapes as report

    return report(read_table(spark, folder, "dead_letters"), read_table(spark, folder, "replay_ledger"))


# -- mart jobs ----------------------------------------------------------------


def _seed_device_mart(spark, folder, mart_root):
    """Start the device mart from the published copy."""
    published = read_table(spark, folder, "published_device_stats")
    write_partitions(
        published.withColumn("event_date", F.to_date("event_hour")),
        f"{mart_root}/hourly_device_stats",
        ["event_date"],
    )


def refresh_hourly_marts(spark, folder):
    root = run_dir(spark, "refresh_hourly_marts")
    raw = _logs(spark, folder)
    result = refresh.refresh_marts(raw, root, SPAN_START, SPAN_END)
    if result.failed:
        raise RuntimeError(f"mart writes failed: {result.failed}")
    return refresh.mart_summary(spark, root, SPAN_START, SPAN_END)


def backfill_marts(spark, folder):
    """The device mart after a backfill; refused requests are stored with their reason."""
    root = run_dir(spark, "backfill_marts")
    _seed_device_mart(spark, folder, root)
    requests = read_table(spark, folder, "backfill_requests")
    refresh.run_backfill_requests(requests, _logs(spark, folder), root, f"{root}/refused_requests")
    return spark.read.parquet(f"{root}/hourly_device_stats").select(
        "event_hour", "device_name", "event_type", "event_count"
    )


def run_backfill_requests(spark, folder):
    """What became of each backfill request, after the marts of all valid ones were recomputed."""
    root = run_dir(spark, "run_backfill_requests")
    _seed_device_mart(spark, folder, root)
    requests = read_table(spark, folder, "backfill_requests")
    return refresh.run_backfill_requests(requests, _logs(spark, folder), root, f"{root}/refused_requests")


def repair_late_hours(spark, folder):
    root = run_dir(spark, "repair_late_hours")
    return refresh.repair_late_hours(_logs(spark, folder), root, SPAN_START, SPAN_END)


def upsert_device_stats(spark, folder):
    root = run_dir(spark, "upsert_device_stats")
    _seed_device_mart(spark, folder, root)
    updates = marts.hourly_device_stats(_span(spark, folder))
    refresh.upsert_mart(spark, updates, f"{root}/hourly_device_stats",
                        ["event_hour", "device_name", "event_type"], ["event_count"])
    return spark.read.parquet(f"{root}/hourly_device_stats").drop("event_date")


def replace_device_stats_interval(spark, folder):
    start, end = "2026-03-01 00:00:00", "2026-03-03 00:00:00"
    root = run_dir(spark, "replace_device_stats_interval")
    _seed_device_mart(spark, folder, root)
    fresh = marts.hourly_device_stats(marts.scan_interval(_logs(spark, folder), start, end))
    result = refresh.write_marts(spark, {"hourly_device_stats": fresh}, root, refresh.interval_hours(spark, start, end))
    if result.failed:
        raise RuntimeError(f"mart write failed: {result.failed}")
    return spark.read.parquet(f"{root}/hourly_device_stats").select(
        "event_hour", "device_name", "event_type", "event_count"
    )


def upsert_top_talkers(spark, folder):
    """Top-talker mart after the shipped upsert: first from rows stored before the cut, then from all rows."""
    root = run_dir(spark, "upsert_top_talkers")
    target = f"{root}/hourly_top_talkers"
    raw = _span(spark, folder)
    cut = F.lit("2026-03-03T00:00:00Z").cast("timestamp")
    first = marts.hourly_top_talkers(raw.where(F.col("created_at") < cut))
    keys, values = ["event_hour", "src_ip"], ["event_count", "rank_no"]
    refresh.upsert_mart(spark, first, target, keys, values)
    refresh.upsert_mart(spark, marts.hourly_top_talkers(raw), target, keys, values)
    return spark.read.parquet(target).select("event_hour", "src_ip", "event_count", "rank_no")


def quality_gate(spark, folder):
    """Publish the device mart again if it passes every check; the report says why it did not."""
    target = f"{run_dir(spark, 'quality_gate')}/published_device_stats"
    return publish_if_clean(read_table(spark, folder, "published_device_stats"), _logs(spark, folder), target)


def publish_hours_gated(spark, folder):
    """The device mart after publishing, hour by hour, what was stored before the late rows of 3 March."""
    root = run_dir(spark, "publish_hours_gated")
    _seed_device_mart(spark, folder, root)
    cut = F.lit("2026-03-03T00:00:00Z").cast("timestamp")
    staged = marts.hourly_device_stats(_span(spark, folder).where(F.col("created_at") < cut))
    judged = publish_hours(staged, _logs(spark, folder), f"{root}/hourly_device_stats", f"{root}/blocked_hours")
    passed = judged.where("reason is null").select("event_hour", F.lit("staged").alias("origin"))
    mart = spark.read.parquet(f"{root}/hourly_device_stats").join(passed, "event_hour", "left").na.fill("kept", ["origin"])
    return mart.select("event_hour", "device_name", "event_type", "event_count", "origin")


def tier_logs(spark, folder):
    root = run_dir(spark, "tier_logs")
    tiering.tier_logs(_logs(spark, folder), f"{root}/hot", f"{root}/archive", SPAN_END, 30)
    return tiering.tier_summary(spark, f"{root}/hot", f"{root}/archive")


# -- raw table loads and synthetic data -------------------------------------


def append_raw_idempotent(spark, folder):
    """Load every raw event twice under one load id; the second load replaces the first."""
    target = f"{run_dir(spark, 'append_raw_idempotent')}/network_logs"
    events = _logs(spark, folder).select(*EVENT_COLUMNS)
    for _ in range(2):
        append_raw(events, target, load_id=7)
    return read_raw_table(spark, target).select(*EVENT_COLUMNS)


def compact_raw_table(spark, folder):
    """Files and rows per date of the raw table, before and after its small files are merged."""
    target = f"{run_dir(spark, 'compact_raw_table')}/network_logs"
    write_loads(_logs(spark, folder), target)
    return compact_raw(spark, target)


def synthesize_logs(spark, folder):
    """One million synthetic events from the device master, 100 per second from the span start."""
    from loglake.sources.synthetic import synthesize_logs as synthesize

    return synthesize(spark, read_table(spark, folder, "device_lookup"), 1_000_000, SPAN_START, 100, 0)
