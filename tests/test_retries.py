"""Retried loads, blocked writes, exact JSON numbers and clocks that run ahead, on small built rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from loglake.plans.quality import publish_if_clean
from loglake.schemas import RAW_TABLE
from loglake.sources.tables import read_if_exists
from loglake.streaming import marts as streams
from loglake.streaming.common import read_raw_stream

LINE = "2026-03-0{} 10:00:00 fw-1 DROP src=10.0.0.1 dst=10.0.0.2 sport=1 dport=2 protocol=TCP"


def test_gate_writes_only_a_clean_mart(spark, tmp_path):
    hour = datetime(2026, 3, 1, 10)
    raw = spark.createDataFrame([(hour + timedelta(minutes=5), "a", "DROP")], "event_time timestamp_ntz, device_name string, event_type string")
    for count, clean in ((2, False), (1, True)):
        mart = spark.createDataFrame([(hour, "a", "DROP", count)], "event_hour timestamp_ntz, device_name string, event_type string, event_count long")
        report = publish_if_clean(mart, raw, f"{tmp_path}/mart")
        assert report.agg(F.sum("violations")).first()[0] == int(not clean)
        assert (read_if_exists(spark, f"{tmp_path}/mart") is not None) == clean


def test_a_clock_that_runs_ahead_costs_no_other_rows(spark, tmp_path):
    """The row of a device a day ahead arrives first; all others still count, also after a restart."""
    stored = datetime(2026, 3, 1, 10, 30, tzinfo=timezone.utc)
    events = [(1, 2, 10), (2, 1, 10), (3, 1, 9), (4, 1, 10)]
    for number, day, hour in events:
        row = (number, datetime(2026, 3, day, hour, 20), "fw-1", "DROP", "10.0.0.1", stored - timedelta(hours=10 - hour))
        frame = spark.createDataFrame([row], "id long, event_time timestamp_ntz, device_name string, event_type string, src_ip string, created_at timestamp")
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        source = read_raw_stream(spark, f"{tmp_path}/landed")
        span = ("2026-03-01 00:00:00", "2026-03-03 00:00:00")
        for name, start, extra in (
            ("stats", streams.stream_hourly_device_stats, ()),
            ("threats", streams.stream_threat_candidates, ()),
            ("talkers", streams.stream_top_talkers, (f"{tmp_path}/talker_counts",)),
        ):
            start(source, f"{tmp_path}/{name}", *extra, f"{tmp_path}/{name}_checkpoint", *span).awaitTermination()
        streams.stream_threat_alerts(source, f"{tmp_path}/alerts", f"{tmp_path}/alerts_checkpoint", *span, min_total=1).awaitTermination()
    for name, value in (("stats", "event_count"), ("threats", "occurrence_count"), ("talkers", "event_count"), ("alerts", "threat_events")):
        assert spark.read.parquet(f"{tmp_path}/{name}").agg(F.sum(value)).first()[0] == len(events), name


def test_counts_of_many_triggers_are_summed_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "MERGE_AFTER", 2)
    source, target = f"{tmp_path}/landed", f"{tmp_path}/stats"
    stored = datetime(2026, 3, 1, 10, 30, tzinfo=timezone.utc)
    for number in range(7):
        row = (number, datetime(2026, 3, 1, 10, 20), "fw-1", "DROP", "10.0.0.1", stored)
        frame = spark.createDataFrame([row], "id long, event_time timestamp_ntz, device_name string, event_type string, src_ip string, created_at timestamp")
        frame.coalesce(1).write.mode("append").parquet(source)
    events = read_raw_stream(spark, source, max_files=1)
    streams.stream_hourly_device_stats(events, target, f"{tmp_path}/checkpoint", "2026-03-01 00:00:00", "2026-03-02 00:00:00").awaitTermination()
    assert spark.read.parquet(target).first()["event_count"] == 7
    left = streams._stored_counts(spark, f"{target}_by_trigger", ["2026-03-01"])
    assert left.agg(F.sum("event_count")).first()[0] == 7 and left.select("trigger").distinct().count() <= 3
