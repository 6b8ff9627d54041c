"""Partitioning for CPU-bound per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rows of a key that has more of them are joined where they lie.
FREQUENT = 100_000


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread a batch input over every core when its scan yields fewer partitions than cores.

    Line and JSON parsing cost CPU per row, so one large file stored as a
    single row group would otherwise be parsed by a single task.  A scan that
    already has at least one partition per core (any large input) is returned
    unchanged, so large loads pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join with a table that has one row per key, and in ``count`` how many rows the key has.

    A shuffle by key would bring all rows of a frequent key to one task.  There
    are few such keys, so they go to the rows instead; only the others are shuffled.
    """
    frequent = per_key.where(F.col(count) > FREQUENT)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(per_key.where(F.col(count) <= FREQUENT), key))
