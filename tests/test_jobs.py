"""Jobs and estimates whose answer is not a plain SQL result.

Ingest and dead letters are checked against the line and field SQL, sketch
estimates against exact DuckDB counts within their stated error, exports by
round trip, and mart jobs by rerunning them and by brute-force merges.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag, duckdb_over, norm
from loglake import queries as q
from loglake.sql import reference_sql

SQL = reference_sql()
SCALES = ["sf0.001", "odd"]

SPAN = "event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'"


def _without_id(df):
    return df.drop("id")


# -- JSON records ---------------------------------------------------------------

# Made-up records for the test: mixed key spellings, JSON nulls, numbers, broken JSON.
RECORDS = [
    '{"event_time": "2026-03-01 10:00:00", "device_name": "fw-1", "event_type": "DROP", "src_ip": "10.0.0.1",'
    ' "dst_ip": "10.0.0.2", "src_port": 1234, "dst_port": "443", "protocol": "TCP"}',
    '{"EVENT_TIME": "2026-03-01 10:00:01", "Device Name": "ignored", "SRC_IP": "1.2.3.4", "src_port": null}',
    '{"event time": "2026-03-01 10:00:02", "device_name": "sw-2"}',
    '{"event_time": "2026-02-30 10:00:00", "device_name": "srv-3"}',
    '{"event_time": "2026-03-01 10:00:03", "dst_port": "99999999999"}',
    '{"event_time": "2026-03-01 10:00:04", "protocol": "' + "X" * 21 + '"}',
    '{"event_time": "2026-03-01 10:00:05", "src_port": ""}',
    "not json at all",
    "[1, 2, 3]",
    '{"event_time": "2026-03-01 10:00:05", "src_port": ""}',
]


def _records(spark):
    rows = [(i, r) for i, r in enumerate(RECORDS)]
    return spark.createDataFrame(rows, "rid long, record string")


# -- line export ------------------------------------------------------------------


# -- sketches ---------------------------------------------------------------------


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_sources_within_error(spark, scale):
    folder = data_dir(scale)
    exact = dict(duckdb_over(folder).sql(
        f"SELECT date_trunc('hour', event_time), count(DISTINCT src_ip) FROM network_logs "
        f"WHERE {SPAN} AND src_ip IS NOT NULL GROUP BY 1"
    ).fetchall())
    rows_exact = dict(duckdb_over(folder).sql(
        f"SELECT date_trunc('hour', event_time), count(*) FROM network_logs "
        f"WHERE {SPAN} AND src_ip IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = q.approx_distinct_sources_hourly(spark, folder).collect()
    assert {r["event_hour"] for r in got} == set(exact)
    for r in got:
        assert abs(r["distinct_sources_est"] - exact[r["event_hour"]]) <= 0.06 * exact[r["event_hour"]]
        assert r["exact_rows"] == rows_exact[r["event_hour"]]


def test_merged_source_sketches_keep_the_bound(spark):
    folder = data_dir("sf0.01")
    got = {r["event_date"]: r["distinct_sources_est"] for r in
           q.approx_distinct_sources_daily(spark, folder).collect()}
    exact = dict(duckdb_over(folder).sql(
        f"SELECT CAST(event_time AS DATE), count(DISTINCT src_ip) FROM network_logs "
        f"WHERE {SPAN} AND src_ip IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.06 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_count_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    counts = {}
    for hour, n in duckdb_over(folder).sql(
        f"SELECT date_trunc('hour', event_time), count(*) FROM network_logs "
        f"WHERE {SPAN} AND src_ip IS NOT NULL GROUP BY 1, src_ip"
    ).fetchall():
        counts.setdefault(hour, []).append(n)
    got = q.approx_source_count_quantiles(spark, folder).collect()
    assert {r["event_hour"] for r in got} == set(counts)
    for r in got:
        values = sorted(counts[r["event_hour"]])
        n = len(values)
        assert r["sources"] == n
        slack = max(1, math.ceil(0.01 * n))
        for col, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(qq * n)
            window = values[max(0, target - 1 - slack): min(n, target + slack)]
            assert r[col] in window, (col, r[col], target)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_match_exact_shares(spark, scale):
    folder = data_dir(scale)
    con = duckdb_over(folder)
    exact = con.sql(
        f"SELECT CAST(event_time AS DATE) d, src_ip, count(*) n, sum(count(*)) OVER (PARTITION BY CAST(event_time AS DATE)) total "
        f"FROM network_logs WHERE {SPAN} AND src_ip IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    got = {(r["event_date"], r["src_ip"]): r["est_count"] for r in q.approx_heavy_hitters_daily(spark, folder).collect()}
    by_key = {(d, ip): (n, total) for d, ip, n, total in exact}
    for (d, ip), (n, total) in by_key.items():
        if n >= 0.01 * total:
            assert (d, ip) in got
    for key, est in got.items():
        n, total = by_key[key]
        assert n >= 0.009 * total
        assert abs(est - n) <= 0.001 * total


# -- synthetic events ---------------------------------------------------------------


def test_synthesized_events_follow_the_profile(spark):
    from loglake.functions.devices import FAMILY_EVENT_TYPES

    folder = data_dir("sf0.001")
    df = q.synthesize_logs(spark, folder)
    assert df.columns == ["id", "event_time", "device_name", "event_type", "src_ip", "dst_ip",
                          "src_port", "dst_port", "protocol"]
    n = 1_000_000
    summary = df.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids"),
        F.min("event_time").alias("t0"), F.max("event_time").alias("t1"),
        F.min("src_port").alias("p0"), F.max("src_port").alias("p1"),
        sum(F.count_if(F.col(c).isNull()) for c in df.columns).alias("nulls"),
    ).first()
    assert summary["rows"] == n and summary["ids"] == n and summary["nulls"] == 0
    assert str(summary["t0"]) == "2026-02-26 00:00:00"
    assert (summary["t1"] - summary["t0"]).total_seconds() == (n - 1) // 100
    assert summary["p0"] >= 1024 and summary["p1"] <= 65535

    lookup = spark.read.parquet(f"{folder}/device_lookup.parquet")
    family = {r[0].lower(): r[1] for r in lookup.collect()}
    devices = Counter()
    for r in df.groupBy("device_name").count().collect():
        devices[r[0]] = r[1]
    shares = Counter()
    for name, c in devices.items():
        shares[family[name]] += c
    for fam, weight in (("firewall", 0.4), ("switch", 0.3), ("server", 0.3)):
        assert abs(shares[fam] / n - weight) <= 0.01
        names = [d for d, f in family.items() if f == fam]
        for d in names:
            assert abs(devices[d] - shares[fam] / len(names)) <= 0.05 * shares[fam] / len(names)
    types = Counter({r[0]: r[1] for r in df.groupBy("event_type").count().collect()})
    for fam, tlist in FAMILY_EVENT_TYPES.items():
        for t in tlist:
            expected = shares[fam] / len(tlist)
            assert abs(types[t] - expected) <= 0.05 * expected
    for col, values in (("dst_port", (22, 80, 443, 3306)), ("protocol", ("TCP", "UDP", "ICMP"))):
        got = {r[0]: r[1] for r in df.groupBy(col).count().collect()}
        assert set(got) == set(values)
        for v in values:
            assert abs(got[v] - n / len(values)) <= 0.05 * n / len(values)


def test_synthesis_is_deterministic_per_seed(spark):
    from loglake.sources.synthetic import synthesize_logs

    lookup = spark.read.parquet(f"{data_dir('sf0.001')}/device_lookup.parquet")

    def digest(seed):
        df = synthesize_logs(spark, lookup, 20_000, "2026-02-26 00:00:00", 100, seed)
        return df.select(F.bit_xor(F.xxhash64(*df.columns)).alias("h")).first()["h"]

    assert digest(0) == digest(0)
    assert digest(0) != digest(1)


# -- forecast -----------------------------------------------------------------------


def test_forecast_covers_the_next_day_and_follows_history(spark):
    folder = data_dir("sf0.01")
    got = q.forecast_device_type_volume(spark, folder).collect()
    assert {r["event_hour"].date().isoformat() for r in got} == {"2026-03-05"}
    families = {r["device_type"] for r in got}
    assert len(got) == 24 * len(families)
    for r in got:
        assert 0 <= r["lower_bound"] <= r["forecast_events"] <= r["upper_bound"]
        assert r["history_days"] == 7
    # The forecast day's total stays in proportion with the week's daily mean.
    total = sum(r["forecast_events"] for r in got)
    (week,) = duckdb_over(folder).sql(f"SELECT count(*) FROM network_logs WHERE {SPAN}").fetchall()[0]
    assert 0.25 * week / 7 <= total <= 4 * week / 7


# -- dead-letter replay ------------------------------------------------------------


# -- mart jobs ---------------------------------------------------------------------


def test_refresh_rerun_keeps_the_tables_equal(spark, tmp_path):
    from loglake.plans import refresh

    raw = q._logs(spark, data_dir("sf0.001"))
    root = str(tmp_path / "marts")
    refresh.refresh_marts(raw, root, q.SPAN_START, q.SPAN_END)

    def stored(mart):
        # Write times differ between runs; the rows themselves must not.
        return bag(spark.read.parquet(f"{root}/{mart}").drop("updated_at").collect())

    once = {m: stored(m) for m in ("hourly_device_stats", "hourly_top_talkers")}
    refresh.refresh_marts(raw, root, q.SPAN_START, q.SPAN_END)
    twice = {m: stored(m) for m in once}
    assert once == twice


def test_refresh_refuses_bounds_off_the_hour():
    from loglake.plans.refresh import check_hour_bounds

    with pytest.raises(ValueError):
        check_hour_bounds("2026-03-01 00:30:00", "2026-03-01 02:00:00")


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_device_stats_matches_brute_force_merge(spark, scale):
    folder = data_dir(scale)
    got = q.upsert_device_stats(spark, folder).select(
        "event_hour", "device_name", "event_type", "event_count", "updated_at")
    con = duckdb_over(folder)
    merged = con.sql(f"""
        WITH u AS ({SQL['hourly_device_stats']}),
             c AS (SELECT DISTINCT event_hour, device_name, event_type, event_count, updated_at FROM published_device_stats)
        SELECT coalesce(u.event_hour, c.event_hour), coalesce(u.device_name, c.device_name),
               coalesce(u.event_type, c.event_type),
               CASE WHEN u.event_hour IS NOT NULL THEN u.event_count ELSE c.event_count END,
               CASE WHEN u.event_hour IS NULL OR u.event_count IS NOT DISTINCT FROM c.event_count THEN c.updated_at END,
               u.event_hour IS NOT NULL AND (c.event_hour IS NULL OR u.event_count IS DISTINCT FROM c.event_count)
        FROM u FULL JOIN c ON u.event_hour = c.event_hour AND u.device_name = c.device_name
                          AND u.event_type = c.event_type
    """).fetchall()
    want_fixed = bag((h, d, t, n, at) for h, d, t, n, at, fresh in merged if not fresh)
    want_fresh = bag((h, d, t, n) for h, d, t, n, at, fresh in merged if fresh)
    fresh_keys = {(norm(h), d, t) for h, d, t, n, at, fresh in merged if fresh}
    rows = got.collect()
    is_fresh = [(norm(r[0]), r[1], r[2]) in fresh_keys for r in rows]
    assert bag(r for r, f in zip(rows, is_fresh) if not f) == want_fixed
    assert bag(r[:4] for r, f in zip(rows, is_fresh) if f) == want_fresh
    assert len(rows) == len(merged)


def test_upsert_refuses_null_keys(spark, tmp_path):
    from loglake.plans import refresh

    target = str(tmp_path / "mart")
    updates = spark.createDataFrame(
        [(None, "fw-1", "DROP", 3)], "event_hour timestamp_ntz, device_name string, event_type string, event_count long"
    )
    with pytest.raises(ValueError):
        refresh.upsert_mart(spark, updates, target, ["event_hour", "device_name", "event_type"], ["event_count"])
