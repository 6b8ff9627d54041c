"""The whole way from landed text files to the hourly marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.plans.ingest import ingest_lines
from loglake.plans.refresh import mart_rows, refresh_marts
from loglake.sources.tables import read_log_lines, read_raw_table


def marts_from_files(spark: SparkSession, files: str, root: str, load_id: int, start: str, end: str) -> DataFrame:
    """Load the text files as raw events, refresh the marts of [start, end) and return their rows.

    Writes network_logs, dead_letters and the four marts below ``root``.  A run
    that is repeated with the same load id replaces its events.
    """
    ingest_lines(read_log_lines(spark, files), f"{root}/network_logs", f"{root}/dead_letters", load_id)
    result = refresh_marts(read_raw_table(spark, f"{root}/network_logs"), root, start, end)
    if result.failed:
        raise RuntimeError(f"mart writes failed: {result.failed}")
    return mart_rows(spark, root)
