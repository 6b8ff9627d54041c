"""Continuous ingest of landed log lines.

Each trigger takes a bounded number of newly landed files, parses and types
them exactly as the batch ingest does, and writes accepted rows to the raw
table and refused lines to the dead-letter table in the same ``foreachBatch``.
The load id of a trigger is ``load_base + batch_id``: a replayed trigger
(after a failure between the write and the commit) gets the same id and
overwrites its own partitions instead of adding rows.  Progress lives in the
checkpoint, so a restart resumes where the last committed trigger stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglake.plans.ingest import ingest_lines

# Load ids of streamed triggers start here, above the ids batch loads use.
STREAM_LOAD_BASE = 1 << 20

LINE_SCHEMA = "received_at timestamp, sender string, value string"


def read_line_stream(spark: SparkSession, source: str, max_files: int | None = None, fmt: str = "text") -> DataFrame:
    """Landed lines as a stream: text files (one line per row) or parquet files with a ``value`` column."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fmt == "text":
        return reader.text(source, lineSep="\n")
    if fmt == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(source)
    raise ValueError("fmt must be 'text' or 'parquet'")


def stream_ingest(lines: DataFrame, raw_target: str, dead_target: str, checkpoint: str,
                  load_base: int = STREAM_LOAD_BASE, patterns: str = "shipped",
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest stream; returns the running query."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(batch, raw_target, dead_target, load_id=load_base + batch_id, patterns=patterns)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
