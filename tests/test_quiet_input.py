"""Jobs on quiet, clean or failing input (all rows are built for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from loglake import queries
from loglake.operators.approx import approx_distinct_sources_hourly
from loglake.plans import refresh
from loglake.schemas import RAW_TABLE
from loglake.session import run_dir

NOON = dt.datetime(2026, 2, 27, 12, 0)


def _events(spark, sources, event_type="LOGIN"):
    rows = [(NOON, event_type, "fw-1", source) for source in sources]
    events = spark.createDataFrame(rows, "event_time timestamp_ntz, event_type string, device_name string, src_ip string")
    for field in RAW_TABLE:
        if field.name not in events.columns:
            events = events.selectExpr("*", f"cast(null as {field.dataType.simpleString()}) as `{field.name}`")
    return events.select(*RAW_TABLE.names)


def test_empty_addresses_count_as_one_source(spark):
    found = approx_distinct_sources_hourly(_events(spark, ["", "", "10.0.0.1", None])).first()
    assert round(found["distinct_sources_est"]) == 2


def test_threats_of_a_quiet_period_are_an_empty_table(spark):
    folder = run_dir(spark, "quiet")
    _events(spark, ["10.0.0.1"]).write.parquet(f"{folder}/network_logs.parquet")
    assert queries.threat_candidates(spark, folder).count() == 0


def test_repair_reports_a_failed_mart_write(spark, monkeypatch):
    failed = refresh.RefreshResult([type("Write", (), {"ok": False})()])
    monkeypatch.setattr(refresh, "backfill_marts", lambda *args, **kwargs: failed)
    with pytest.raises(RuntimeError):
        refresh.repair_late_hours(_events(spark, ["10.0.0.1"]), "unused", "2026-02-27 12:00:00", "2026-02-27 13:00:00")
