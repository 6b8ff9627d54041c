"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "network_logs",
    "log_lines",
    "log_records",
    "dead_letters",
    "replay_ledger",
    "device_lookup",
    "allowed_ports",
    "published_device_stats",
    "backfill_requests",
)


def norm(value):
    """A comparable form of one cell: UTC-naive ISO text for times, rounded floats, NaN as NULL."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def assert_same_rows(df, relation) -> None:
    """A Spark DataFrame and a DuckDB relation hold the same columns and the same multiset of rows."""
    assert list(df.columns) == list(relation.columns)
    got, want = bag(df.collect()), bag(relation.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
