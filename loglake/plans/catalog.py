"""Catalog tables over the storage layout the jobs write.

The jobs write parquet folders by path (``<location>/<table>``, partitioned by
event date, and the raw table also by the load that wrote the files).  ``create_tables`` registers the
database, the raw table and the four marts in the session catalog over those
same folders, so SQL users can query them by name.  Counts default to 0, as
an insert that names only the keys expects.  Creation is idempotent: tables
that exist are left as they are, data included.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Column definitions of each table, partition columns last.
TABLE_COLUMNS = {
    "network_logs": (
        "id BIGINT, event_time TIMESTAMP_NTZ, device_name STRING, event_type STRING, src_ip STRING, "
        "dst_ip STRING, src_port INT, dst_port INT, protocol STRING, device_type STRING, "
        "created_at TIMESTAMP, load_id BIGINT, event_date DATE, part BIGINT"
    ),
    "hourly_device_stats": (
        "event_hour TIMESTAMP_NTZ, device_name STRING, event_type STRING, event_count BIGINT DEFAULT 0, "
        "updated_at TIMESTAMP, event_date DATE"
    ),
    "threat_candidates": (
        "event_hour TIMESTAMP_NTZ, src_ip STRING, event_type STRING, occurrence_count BIGINT DEFAULT 0, "
        "updated_at TIMESTAMP, event_date DATE"
    ),
    "hourly_device_type_trend": (
        "event_hour TIMESTAMP_NTZ, device_type STRING, total_events BIGINT DEFAULT 0, "
        "updated_at TIMESTAMP, event_date DATE"
    ),
    "hourly_top_talkers": (
        "event_hour TIMESTAMP_NTZ, src_ip STRING, event_count BIGINT DEFAULT 0, rank_no INT, "
        "updated_at TIMESTAMP, event_date DATE"
    ),
}

PARTITION_COLUMNS = {
    "network_logs": ("event_date", "part"),
    "hourly_device_stats": ("event_date",),
    "threat_candidates": ("event_date",),
    "hourly_device_type_trend": ("event_date",),
    "hourly_top_talkers": ("event_date",),
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the five tables under ``location`` if absent; return their qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote(location)}")
    names = []
    for table, columns in TABLE_COLUMNS.items():
        parts = ", ".join(PARTITION_COLUMNS[table])
        path = f"{location.rstrip('/')}/{table}"
        # An empty append makes the folder without touching rows already there.
        schema = re.sub(r" DEFAULT [^,]+", "", columns)
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*PARTITION_COLUMNS[table]).parquet(path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet "
            f"PARTITIONED BY ({parts}) LOCATION {_quote(path)}"
        )
        names.append(f"{database}.{table}")
    return names


def register_partitions(spark: SparkSession, database: str, tables=None) -> None:
    """Make partitions that jobs wrote by path visible to the catalog tables.

    Each table's partition folders are listed again, so a job passes only the
    tables it wrote; by default all five are registered.
    """
    for table in TABLE_COLUMNS if tables is None else tables:
        if table not in TABLE_COLUMNS:
            raise ValueError(f"unknown table: {table}")
        spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")
