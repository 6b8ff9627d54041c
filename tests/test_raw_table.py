"""Compaction and retries of the raw table, replays with one ledger, and hours that are published alone."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from loglake import queries as q
from loglake.plans import quality, refresh
from loglake.plans.compaction import compact_raw, in_few_parts
from loglake.plans.storage import append_raw
from loglake.sources.tables import read_log_lines, read_raw_table, read_table
from loglake.streaming.ingest import read_line_stream

HOUR = datetime(2026, 3, 1, 10)
MART = "event_hour timestamp_ntz, device_name string, event_type string, event_count long"


def test_compacted_table_holds_the_same_rows_in_few_files(spark):
    folder = data_dir("sf0.001")
    report = {r["event_date"]: r for r in q.compact_raw_table(spark, folder).collect()}
    logs = read_table(spark, folder, "network_logs").groupBy(F.to_date("event_time").alias("day"))
    want = {r["day"]: (r["n"], r["loads"]) for r in logs.agg(F.count("*").alias("n"), F.countDistinct("load_id").alias("loads")).collect()}
    assert {day: (r["row_count"], r["loads"]) for day, r in report.items()} == want
    assert all(r["files_after"] == 1 and r["files_before"] >= r["loads"] for r in report.values())


def test_compaction_shuffles_no_events(spark, tmp_path):
    rows = spark.range(0, 60, 1, 6).selectExpr("id", "id % 3 as load_id", "timestamp_seconds(id) as event_time")
    rows.write.parquet(f"{tmp_path}/rows")
    merged = in_few_parts(spark.read.parquet(f"{tmp_path}/rows"), 2)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    assert merged.rdd.getNumPartitions() <= 2 and merged.count() == 60


def test_a_load_is_replaced_alone_before_and_after_compaction(spark, tmp_path):
    target = f"{tmp_path}/raw"

    def load(load_id, days, name):
        rows = [(load_id * 100 + at, HOUR + timedelta(days=day), name) for at, day in enumerate(days)]
        append_raw(spark.createDataFrame(rows, "id long, event_time timestamp_ntz, device_name string"), target, load_id)

    def stored():
        return Counter((r["load_id"], r["event_date"].day, r["device_name"]) for r in read_raw_table(spark, target).collect())

    for load_id in (1, 2, 3):
        load(load_id, [0, 0, 1], "first")
    load(3, [2], "second")
    rows = stored()
    assert rows == {(1, 1, "first"): 2, (1, 2, "first"): 1, (2, 1, "first"): 2, (2, 2, "first"): 1, (3, 3, "second"): 1}
    for _ in range(2):
        report = compact_raw(spark, target, rows_per_file=2).collect()
        assert stored() == rows and all(r["files_after"] <= 1 + r["row_count"] // 2 for r in report)
    load(2, [1, 4], "third")
    assert stored() == {(1, 1, "first"): 2, (1, 2, "first"): 1, (2, 2, "third"): 1, (2, 5, "third"): 1, (3, 3, "second"): 1}
    load(1, [0], "fourth")
    load(2, [0], "fifth")
    assert stored() == {(1, 1, "fourth"): 1, (2, 1, "fifth"): 1, (3, 3, "second"): 1}


def test_blocked_hours_keep_their_rows_and_are_stored_with_a_reason(spark, tmp_path):
    raw = spark.createDataFrame([(HOUR + timedelta(hours=h), "a", "DROP") for h in (0, 1, 1, 3)], "event_time timestamp_ntz, device_name string, event_type string")
    target, blocked = f"{tmp_path}/mart", f"{tmp_path}/blocked"

    def publish(*counts, **changed):
        rows = [(HOUR + timedelta(hours=h), changed.get("device", "a"), "DROP", n) for h, n in enumerate(counts)]
        quality.publish_hours(spark.createDataFrame(rows, MART), raw, target, blocked)
        hours = {r["event_hour"].hour: r["event_count"] for r in spark.read.parquet(target).collect()}
        return hours, {r["event_hour"].hour: r["reason"] for r in spark.read.parquet(blocked).collect()}

    assert publish(1, 1, 1) == ({10: 1}, {11: "count_mismatch", 12: "count_mismatch"})
    assert publish(2, 2) == ({10: 1, 11: 2}, {10: "count_mismatch", 12: "count_mismatch"})
    assert publish(1, 0, device=None) == ({10: 1, 11: 2}, {10: "null_key", 11: "null_key", 12: "count_mismatch"})


def test_refused_backfill_requests_are_stored_with_their_reason(spark, tmp_path):
    rows = [(1, HOUR, HOUR + timedelta(hours=1)), (2, HOUR, HOUR), (3, HOUR, HOUR + timedelta(minutes=90))]
    requests = spark.createDataFrame(rows, "request_id long, interval_start timestamp_ntz, interval_end timestamp_ntz")
    raw = spark.createDataFrame([(HOUR, "a", "DROP", "s"), (HOUR + timedelta(hours=5), "a", "DROP", "s")], "event_time timestamp_ntz, device_name string, event_type string, src_ip string")
    report = refresh.run_backfill_requests(requests, raw, f"{tmp_path}/marts", f"{tmp_path}/refused")
    assert {r["request_id"]: (r["status"], r["hours"], r["events"]) for r in report.collect()} == {
        1: ("done", 1, 1), 2: ("bad_interval", 0, 0), 3: ("not_on_hour", 0, 0)}
    refused = spark.read.parquet(f"{tmp_path}/refused").collect()
    assert {r["request_id"]: r["status"] for r in refused} == {2: "bad_interval", 3: "not_on_hour"}


def test_only_line_feeds_end_lines(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/a.log").write_bytes("one\rtwo\r\n\nthrée".encode())
    want = ["", "one\rtwo\r", "thrée"]
    assert sorted(r["value"] for r in read_log_lines(spark, f"{tmp_path}/lines").collect()) == want
    stream = read_line_stream(spark, f"{tmp_path}/lines").writeStream.format("parquet").option("path", f"{tmp_path}/out")
    stream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sorted(r["value"] for r in spark.read.parquet(f"{tmp_path}/out").collect()) == want


def test_refused_payloads_are_grouped_by_shape(spark):
    # Made-up payloads.
    texts = {" fw-01  DROP src=10.0.0.7": "x-x x src=x.x.x.x", "é̱1_a\t=b\r\n": "x =x", "": "", "a=b=c ==": "a=b=x =="}
    stored = HOUR
    rows = [(at, text, "line", stored) for at, text in enumerate([*texts, "sw-2 UP src=1.2.3.4"])]
    letters = spark.createDataFrame(rows, "letter_id long, payload string, payload_format string, stored_at timestamp")
    ledger = spark.createDataFrame([(0, "replayed"), (0, "replayed"), (1, "failed")], "letter_id long, outcome string")
    found = {r["shape"]: (r["letters"], r["waiting"]) for r in quality.refused_payload_shapes(letters, ledger).collect()}
    assert found == {shape: (2, 1) if "src" in shape else (1, 1) for shape in texts.values()}
