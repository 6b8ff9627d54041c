"""Reading the input tables and loglake's own written tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loglake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per newline-ended UTF-8 line of the landed text files under ``path``."""
    return spark.read.text(path, lineSep="\n")


def read_if_exists(spark: SparkSession, path: str, schema=None, base_path: str | None = None) -> DataFrame | None:
    """Read a parquet table, or None when nothing was written there yet.

    ``base_path`` names the table when ``path`` is only some of its partitions.
    """
    try:
        reader = spark.read if base_path is None else spark.read.option("basePath", base_path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw event table with its full schema.

    Files written before ``device_type`` was stored lack that column; reading
    with the wider schema gives NULL for them.
    """
    return spark.read.schema(schemas.RAW_TABLE).parquet(path).select(*schemas.RAW_TABLE.fieldNames())
