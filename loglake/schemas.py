"""Explicit schemas of the tables loglake reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight event fields of a log line or JSON record, in wire order.
EVENT_FIELDS = (
    "event_time",
    "device_name",
    "event_type",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "protocol",
)
TEXT_FIELDS = ("device_name", "event_type", "src_ip", "dst_ip", "protocol")
PORT_FIELDS = ("src_port", "dst_port")

# Column widths of the raw table; longer text is refused.
MAX_LENGTHS = {"device_name": 100, "event_type": 50, "src_ip": 50, "dst_ip": 50, "protocol": 20}

# Extracted fields keep at most this many characters.
MAX_FIELD_CHARS = 1024

EVENT_COLUMNS = ("id",) + EVENT_FIELDS

TYPED_EVENT = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("event_time", T.TimestampNTZType(), False),
        T.StructField("device_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
    ]
)

RAW_TABLE = T.StructType(
    TYPED_EVENT.fields
    + [
        T.StructField("device_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

DEAD_LETTERS = T.StructType(
    [
        T.StructField("letter_id", T.LongType(), False),
        T.StructField("payload", T.StringType(), False),
        T.StructField("payload_format", T.StringType(), False),
        T.StructField("reason", T.StringType(), False),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType(), False),
    ]
)

REPLAY_LEDGER = T.StructType(
    [
        T.StructField("letter_id", T.LongType(), False),
        T.StructField("replayed_at", T.TimestampType(), False),
        T.StructField("outcome", T.StringType(), False),
        # The event that a replayed letter became, and the replay that tried it.
        T.StructField("event_id", T.LongType()),
        T.StructField("replay_batch", T.LongType()),
    ]
)

# Mart keys and value columns.
MART_KEYS = {
    "hourly_device_stats": ("event_hour", "device_name", "event_type"),
    "threat_candidates": ("event_hour", "src_ip", "event_type"),
    "hourly_device_type_trend": ("event_hour", "device_type"),
    "hourly_top_talkers": ("event_hour", "src_ip"),
}
MART_VALUES = {
    "hourly_device_stats": ("event_count",),
    "threat_candidates": ("occurrence_count",),
    "hourly_device_type_trend": ("total_events",),
    "hourly_top_talkers": ("event_count", "rank_no"),
}
MART_TOTAL = {
    "hourly_device_stats": "event_count",
    "threat_candidates": "occurrence_count",
    "hourly_device_type_trend": "total_events",
    "hourly_top_talkers": "event_count",
}
