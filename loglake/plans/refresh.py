"""Mart refresh, backfill and late-data repair.

The hourly job scans the raw table once for its interval (pruned by event
date, filtered by event time, persisted) and derives all four marts from that
scan.  Each mart is written independently: one failing does not undo the
others.  Writes replace the interval's hours, so a rerun gives what one clean
run gives and an hour that lost its rows ends empty.  ``mode='upsert'``
reproduces the shipped merge instead, which keeps stale keys.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.time import hours_between, is_on_hour, ntz, parse_bound
from loglake.operators import marts
from loglake.operators.analytics import late_hours
from loglake.plans.storage import null_key_count, replace_hours, upsert_rows, write_partitions
from loglake.schemas import MART_KEYS, MART_TOTAL, MART_VALUES
from loglake.sources.tables import read_if_exists
from loglake.session import checkpointed

MART_NAMES = tuple(MART_KEYS)

# The only raw columns that the four marts are made from.
MART_INPUTS = ("event_time", "device_name", "event_type", "src_ip")


def compute_marts(events: DataFrame, min_count: int = 1, rules: str = "shipped", k: int = 10) -> dict[str, DataFrame]:
    """The four hourly marts over already-scanned events."""
    return {
        "hourly_device_stats": marts.hourly_device_stats(events),
        "threat_candidates": marts.threat_candidates(events, min_count),
        "hourly_device_type_trend": marts.hourly_device_type_trend(events, rules),
        "hourly_top_talkers": marts.hourly_top_talkers(events, k),
    }


def check_hour_bounds(start: str, end: str) -> None:
    s, e = parse_bound(start), parse_bound(end)
    if not (is_on_hour(s) and is_on_hour(e)):
        raise ValueError(f"interval bounds must be on the hour: [{start}, {end})")
    if e <= s:
        raise ValueError(f"empty or reversed interval: [{start}, {end})")


def interval_hours(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per hour of [start, end), from the bounds alone."""
    n = hours_between(start, end)
    return spark.range(n).select(
        (ntz(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"), F.lit(0), F.lit(0))).alias("event_hour")
    )


def _dates_of(hours: DataFrame) -> list[str]:
    return sorted({r[0].isoformat() for r in hours.select(F.to_date("event_hour")).distinct().collect()})


@dataclass
class MartWrite:
    mart: str
    ok: bool
    error: str | None = None


@dataclass
class RefreshResult:
    writes: list[MartWrite] = field(default_factory=list)

    @property
    def failed(self) -> list[MartWrite]:
        return [w for w in self.writes if not w.ok]


def write_marts(spark: SparkSession, computed: dict[str, DataFrame], mart_root: str, hours: DataFrame,
                mode: str = "replace", now=None) -> RefreshResult:
    """Write each mart for the given hours, independently of the others.

    The marts share no output, so their writes are submitted as concurrent
    Spark jobs; a mart that fails is reported and the others still land.
    """
    if mode not in ("replace", "upsert"):
        raise ValueError("mode must be 'replace' or 'upsert'")
    hours = hours.persist(StorageLevel.MEMORY_AND_DISK)
    dates = _dates_of(hours)

    def write_one(name: str, df: DataFrame) -> MartWrite:
        target = f"{mart_root}/{name}"
        try:
            if mode == "replace":
                replace_hours(spark, df.withColumn("updated_at", F.current_timestamp() if now is None else now),
                              target, hours, dates)
            else:
                upsert_mart(spark, df, target, list(MART_KEYS[name]), list(MART_VALUES[name]), now)
            return MartWrite(name, True)
        except Exception as exc:  # one mart failing must not stop the others
            return MartWrite(name, False, f"{type(exc).__name__}: {exc}")

    try:
        with ThreadPoolExecutor(max_workers=max(1, len(computed))) as pool:
            futures = [pool.submit(write_one, name, df) for name, df in computed.items()]
            return RefreshResult([f.result() for f in futures])
    finally:
        hours.unpersist()


def upsert_mart(spark: SparkSession, updates: DataFrame, target: str, keys: list[str], values: list[str],
                now=None) -> None:
    """Shipped merge: insert new keys, overwrite existing ones, keep every other row.

    Only the dates the updates touch are rewritten.  Update rows with a NULL
    key refuse the whole write.
    """
    updates = checkpointed(updates)
    if null_key_count(updates, keys):
        raise ValueError(f"refused: update rows with a NULL key in {keys}")
    dates = [r[0] for r in updates.select(F.to_date(keys[0]).alias("d")).distinct().collect()]
    current = read_if_exists(spark, target)
    if current is None:
        merged = upsert_rows(spark.createDataFrame([], updates.schema.add("updated_at", "timestamp")),
                             updates, keys, values, now)
    else:
        touched = current.where(F.col("event_date").isin([F.lit(d) for d in dates])).drop("event_date")
        merged = upsert_rows(touched, updates, keys, values, now)
    out = checkpointed(merged.withColumn("event_date", F.to_date(keys[0])))
    write_partitions(out, target, ["event_date"])


def refresh_marts(raw: DataFrame, mart_root: str, start: str, end: str, mode: str = "replace",
                  min_count: int = 1, rules: str = "shipped", now=None) -> RefreshResult:
    """The hourly job: compute and write all four marts for [start, end)."""
    check_hour_bounds(start, end)
    spark = raw.sparkSession
    scanned = marts.scan_interval(raw, start, end).select(*MART_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        computed = compute_marts(scanned, min_count, rules)
        return write_marts(spark, computed, mart_root, interval_hours(spark, start, end), mode, now)
    finally:
        scanned.unpersist()


def mart_summary(spark: SparkSession, mart_root: str, start: str, end: str) -> DataFrame:
    """(mart, row_count, total) of each mart's rows in [start, end)."""
    parts = []
    for name in MART_NAMES:
        df = read_if_exists(spark, f"{mart_root}/{name}")
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("mart"), F.lit(0).cast("bigint").alias("row_count"),
                                               F.lit(0).cast("bigint").alias("total")))
            continue
        rows = marts.scan_interval(df, start, end, time_col="event_hour")
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("row_count"), F.sum(MART_TOTAL[name]).cast("bigint").alias("total"))
            .select(F.lit(name).alias("mart"), "row_count", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_rows(spark: SparkSession, mart_root: str) -> DataFrame:
    """All rows of the four marts in one table: mart, event_hour, name, event_type, total and rank_no."""
    parts = []
    for mart, keys in MART_KEYS.items():
        df = read_if_exists(spark, f"{mart_root}/{mart}")
        if df is not None:
            optional = (F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in (("event_type", "string"), ("rank_no", "int")))
            event_type, rank_no = optional
            parts.append(df.select(F.lit(mart).alias("mart"), "event_hour", F.col(keys[1]).alias("name"), event_type,
                                   F.col(MART_TOTAL[mart]).alias("total"), rank_no))
    nothing = spark.createDataFrame([], "mart string, event_hour timestamp_ntz, name string, event_type string, total bigint, rank_no int")
    return reduce(DataFrame.unionByName, parts, nothing)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``invalid_reason``: 'empty_or_reversed', 'off_hour', or NULL for a runnable request."""
    s, e = F.col("interval_start"), F.col("interval_end")

    def off_hour(c):
        return (F.minute(c) != 0) | (F.second(c) != 0) | (F.date_format(c, "SSSSSS") != "000000")

    reason = F.when(s.isNull() | e.isNull(), F.lit("missing_bound")).when(e <= s, F.lit("empty_or_reversed")).when(
        off_hour(s) | off_hour(e), F.lit("off_hour")
    )
    return requests.withColumn("invalid_reason", reason)


def requested_hours(requests: DataFrame) -> DataFrame:
    """Distinct hours covered by valid requests; repeats and overlaps merge."""
    valid = validate_requests(requests).where(F.col("invalid_reason").isNull())
    hours = valid.select(
        F.explode(
            F.sequence(
                F.col("interval_start"),
                F.col("interval_end") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("event_hour")
    )
    return hours.distinct()


def scan_hours(raw: DataFrame, hours: DataFrame) -> DataFrame:
    """Raw events of the given hours.

    The dates prune partitions and the range from the first to the last hour
    reaches the parquet reader, so other history is not read.
    """
    first, last = hours.agg(F.min("event_hour"), F.max("event_hour")).first()
    if first is None:
        return raw.where(F.lit(False))
    scan = marts.scan_interval(raw, str(first), str(last + timedelta(hours=1)))
    if "event_date" in raw.columns:
        scan = scan.where(F.col("event_date").isin([F.lit(d).cast("date") for d in _dates_of(hours)]))
    hour = marts.hour_floor("event_time")
    return scan.withColumn("_hour", hour).join(hours.select(F.col("event_hour").alias("_hour")), "_hour", "left_semi").drop("_hour")


def backfill_marts(raw: DataFrame, mart_root: str, hours: DataFrame, mode: str = "replace",
                   min_count: int = 1, rules: str = "shipped", now=None) -> RefreshResult:
    """Recompute all four marts for exactly the given hours in one pass; other hours stay as they are."""
    spark = raw.sparkSession
    hours = hours.select("event_hour").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    scan = scan_hours(raw, hours).select(*MART_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_marts(spark, compute_marts(scan, min_count, rules), mart_root, hours, mode, now)
    finally:
        scan.unpersist()
        hours.unpersist()


def run_backfill_requests(requests: DataFrame, raw: DataFrame, mart_root: str, refused_target: str) -> DataFrame:
    """Backfill the hours of all valid requests; refuse the others and store them with their reason.

    Returns one row per request: request_id, status ('done', 'bad_interval' or
    'not_on_hour'), and the hours and raw events of its interval, 0 if refused.
    """
    reason = F.col("invalid_reason")
    status = F.when(reason.isNull(), "done").when(reason == "off_hour", "not_on_hour").otherwise("bad_interval")
    judged = checkpointed(validate_requests(requests).withColumn("status", status))
    judged.where("status <> 'done'").drop("invalid_reason").write.mode("overwrite").parquet(refused_target)
    hours = requested_hours(requests)
    result = backfill_marts(raw, mart_root, hours)
    if result.failed:
        raise RuntimeError(f"mart writes failed: {result.failed}")
    done = judged.where("status = 'done'").select(
        "request_id",
        F.explode(F.expr("sequence(interval_start, interval_end - INTERVAL 1 HOUR, INTERVAL 1 HOUR)")).alias("event_hour"),
    )
    per_hour = scan_hours(raw, hours).groupBy(marts.hour_floor("event_time").alias("event_hour")).agg(F.count(F.lit(1)).alias("n"))
    sums = done.join(per_hour, "event_hour", "left").groupBy("request_id").agg(F.count(F.lit(1)).alias("hours"), F.sum("n").alias("events"))
    filled = (F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("hours", "events"))
    return judged.join(sums, "request_id", "left").select("request_id", "status", *filled)


def repair_late_hours(raw: DataFrame, mart_root: str, start: str, end: str, grace_hours: int = 2,
                      now=None) -> DataFrame:
    """Find hours of [start, end) that late rows touched and recompute the marts for them.

    Returns the late-hour report (event_hour, late_rows, latest_arrival); a
    mart that could not be written is an error.
    """
    report = checkpointed(late_hours(marts.scan_interval(raw, start, end), grace_hours))
    result = backfill_marts(raw, mart_root, report.select("event_hour"), now=now)
    if result.failed:
        raise RuntimeError(f"mart repair failed: {result.failed}")
    return report
