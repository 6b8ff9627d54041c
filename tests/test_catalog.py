"""Catalog tables see what the raw append and the mart refresh write by path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag
from loglake import queries as q
from loglake.plans import refresh
from loglake.plans.catalog import TABLE_COLUMNS, create_tables, register_partitions
from loglake.plans.storage import append_raw, write_partitions
from loglake.schemas import EVENT_COLUMNS


def test_catalog_tables_read_what_the_jobs_wrote(spark, tmp_path):
    location = str(tmp_path / "lake")
    names = create_tables(spark, "lake_catalog_test", location)
    assert names == [f"lake_catalog_test.{t}" for t in TABLE_COLUMNS]
    assert all(spark.table(n).count() == 0 for n in names)

    logs = q._logs(spark, data_dir("sf0.001"))
    events = logs.select(*EVENT_COLUMNS, "device_type", "created_at")
    append_raw(events, f"{location}/network_logs", load_id=3)
    result = refresh.refresh_marts(logs, location, q.SPAN_START, q.SPAN_END)
    assert not result.failed

    # Creating again keeps the rows already written.
    assert create_tables(spark, "lake_catalog_test", location) == names
    register_partitions(spark, "lake_catalog_test")
    for table in TABLE_COLUMNS:
        by_name = spark.table(f"lake_catalog_test.{table}")
        by_path = spark.read.parquet(f"{location}/{table}").select(*by_name.columns)
        assert by_name.count() > 0
        assert bag(by_name.collect()) == bag(by_path.collect()), table
    assert spark.table("lake_catalog_test.network_logs").count() == logs.count()


def test_registering_one_table_leaves_the_others(spark, tmp_path):
    location = str(tmp_path / "lake")
    create_tables(spark, "lake_one_table_test", location)
    hour, written, day = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 2), dt.date(2026, 3, 1)
    threats = spark.createDataFrame(
        [(hour, "10.0.0.1", "DROP", 4, written, day)],
        "event_hour timestamp_ntz, src_ip string, event_type string, occurrence_count bigint, "
        "updated_at timestamp, event_date date",
    )
    device_stats = spark.createDataFrame(
        [(hour, "fw-1", "DROP", 4, written, day)],
        "event_hour timestamp_ntz, device_name string, event_type string, event_count bigint, "
        "updated_at timestamp, event_date date",
    )
    write_partitions(threats, f"{location}/threat_candidates", ["event_date"])
    write_partitions(device_stats, f"{location}/hourly_device_stats", ["event_date"])
    register_partitions(spark, "lake_one_table_test", ["threat_candidates"])
    assert spark.table("lake_one_table_test.threat_candidates").count() == 1
    assert spark.table("lake_one_table_test.hourly_device_stats").count() == 0
    with pytest.raises(ValueError):
        register_partitions(spark, "lake_one_table_test", ["no_such_table"])


def test_counts_default_to_zero(spark, tmp_path):
    create_tables(spark, "lake_defaults_test", str(tmp_path / "lake"))
    spark.sql(
        "INSERT INTO lake_defaults_test.hourly_device_stats (event_hour, device_name, event_type, event_date) "
        "VALUES (TIMESTAMP_NTZ '2026-03-01 10:00:00', 'fw-1', 'DROP', DATE '2026-03-01')"
    )
    spark.sql(
        "INSERT INTO lake_defaults_test.hourly_top_talkers (event_hour, src_ip, rank_no, event_date) "
        "VALUES (TIMESTAMP_NTZ '2026-03-01 10:00:00', '10.0.0.1', 1, DATE '2026-03-01')"
    )
    assert [r[0] for r in spark.table("lake_defaults_test.hourly_device_stats").select("event_count").collect()] == [0]
    assert [r[0] for r in spark.table("lake_defaults_test.hourly_top_talkers").select("event_count").collect()] == [0]
