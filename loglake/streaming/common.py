"""Shared pieces of the streaming jobs.

The raw event stream is read from landed parquet files in arrival order.  A
row counts toward an hourly mart when its event time lies in the report span
and it was stored no later than ``delay`` past the end of its hour
(``created_at <= event_hour + 1 hour + delay``, the hour read as UTC).  That
rule depends only on the row's own times, so a stream and a batch over the
same rows agree; later rows are left to the late-data repair.

No watermark is involved: one device clock that runs ahead would move it past
the rows of all others.  The marts keep the counts of every trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.time import hour_floor, hour_instant_utc, ntz
from loglake.schemas import RAW_TABLE


def read_raw_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The raw event table's landed parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(RAW_TABLE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def minutes(text: str) -> int:
    """Whole minutes of a delay written as '<n> minutes' or '<n> hours'."""
    number, unit = text.split()
    factor = {"minute": 1, "minutes": 1, "hour": 60, "hours": 60}[unit]
    return int(number) * factor


def counted_rows(events: DataFrame, start: str, end: str, delay: str = "10 minutes") -> DataFrame:
    """Rows that count toward the hourly marts, with their ``event_hour``."""
    deadline = hour_instant_utc("event_time") + F.make_dt_interval(
        F.lit(0), F.lit(1), F.lit(minutes(delay)), F.lit(0)
    )
    kept = events.where(
        (F.col("event_time") >= ntz(start))
        & (F.col("event_time") < ntz(end))
        & (F.col("created_at") <= deadline)
    )
    return kept.select("*", hour_floor("event_time").alias("event_hour"))
