"""Keyed writes on partitioned parquet tables.

Tables are partitioned by date (raw events by event date and part, which is the
load that wrote the files or MERGED_PART, marts by the date of their hour, dead
letters by batch).  Writes use dynamic partition
overwrite, so a rerun replaces exactly the partitions it produces: a retried
load or batch replaces itself, and an interval refresh rewrites only the
dates it touches.  A date the fresh result leaves empty is overwritten with an
empty partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.schemas import DEAD_LETTERS, RAW_TABLE
from loglake.session import checkpointed
from loglake.sources.tables import read_if_exists


# The part that holds the rows of many loads once a date has been compacted.
MERGED_PART = -1


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Dynamic partition overwrite: partitions present in ``df`` are replaced, others kept.

    Rows are brought together by partition first, so each gets few files;
    adaptive execution spreads a large partition over several tasks.
    """
    (
        df.hint("rebalance", *(F.col(name) for name in partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def clear_partitions(spark: SparkSession, path: str, column: str, values: list[str], schema) -> None:
    """Overwrite each named partition with no rows (its old files are replaced)."""
    data_schema = type(schema)([f for f in schema.fields if f.name not in (column, "event_date")])
    nothing = spark.createDataFrame([], data_schema)
    for value in values:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{path}/{column}={value}"
        )


def merged_loads_path(target: str) -> str:
    """Where compaction notes the loads (event_date, load_id) that it has merged."""
    return f"{target.rstrip('/')}_merged_loads"


def write_loads(events: DataFrame, target: str) -> None:
    """Write events that carry their load_id to the raw table, each load as its own part."""
    parts = events.withColumn("event_date", F.to_date("event_time")).withColumn("part", F.col("load_id"))
    write_partitions(parts, target, ["event_date", "part"])


def withdraw_load(spark: SparkSession, target: str, load_id: int) -> None:
    """Take the rows of one load out of the raw table, compacted dates included."""
    earlier = read_if_exists(spark, f"{target}/event_date=*/part={load_id}", RAW_TABLE, base_path=target)
    if earlier is not None:
        for row in earlier.select(F.to_date("event_time").alias("day")).distinct().collect():
            clear_partitions(spark, f"{target}/event_date={row['day']}", "part", [str(load_id)], RAW_TABLE)
    merged = read_if_exists(spark, merged_loads_path(target), "load_id bigint, event_date date")
    days = [] if merged is None else [row["event_date"] for row in merged.where(F.col("load_id") == load_id).collect()]
    if not days:
        return
    on_days = F.col("event_date").isin([F.lit(day) for day in days])
    table = spark.read.schema(RAW_TABLE).parquet(target).where(on_days & (F.col("part") == MERGED_PART))
    rest = checkpointed(table.where(~F.col("load_id").eqNullSafe(load_id)))
    others = checkpointed(merged.where(on_days & ~F.col("load_id").eqNullSafe(load_id)))
    write_partitions(rest, target, ["event_date", "part"])
    left = {row["event_date"] for row in others.select("event_date").distinct().collect()}
    for day in set(days) - left:
        clear_partitions(spark, f"{target}/event_date={day}", "part", [str(MERGED_PART)], RAW_TABLE)
    write_partitions(others, merged_loads_path(target), ["event_date"])
    clear_partitions(spark, merged_loads_path(target), "event_date", [str(day) for day in set(days) - left], merged.schema)


def append_raw(events: DataFrame, target: str, load_id: int) -> None:
    """Append one load of typed events to the raw table.

    Identical events are separate rows and are never deduplicated.  The rows of
    an earlier attempt at the same load go first, also on dates that the load no
    longer has; an attempt that breaks off is made good by the next one.
    """
    withdraw_load(events.sparkSession, target, load_id)
    write_loads(events.withColumn("load_id", F.lit(load_id).cast("bigint")), target)


def write_dead_letters(rejected: DataFrame, target: str, batch_id: int) -> None:
    """Store the refused payloads of a batch with their reason, in place of those of an earlier attempt."""
    spark = rejected.sparkSession
    if read_if_exists(spark, f"{target}/batch_id={batch_id}", DEAD_LETTERS) is not None:
        clear_partitions(spark, target, "batch_id", [str(batch_id)], DEAD_LETTERS)
    write_partitions(rejected, target, ["batch_id"])


def replace_hours(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    hours: DataFrame,
    dates: list[str],
    hour_col: str = "event_hour",
) -> None:
    """Make the target's rows in ``hours`` equal to ``updates``; keep all other rows.

    ``hours`` is a one-column DataFrame of the replaced hours and ``dates``
    the calendar dates they fall on.  Rows of those dates outside the hours
    are carried over; the result is checkpointed before the overwrite, so the
    write never reads files it is replacing and survives lost executors.
    """
    hours = hours.select(F.col(hours.columns[0]).alias(hour_col))
    fresh = updates.join(hours, hour_col, "left_semi")
    fresh = fresh.withColumn("event_date", F.to_date(hour_col))
    current = read_if_exists(spark, target)
    if current is not None:
        date_values = [F.lit(d).cast("date") for d in dates]
        kept = current.where(F.col("event_date").isin(date_values)).join(hours, hour_col, "left_anti")
        fresh = kept.unionByName(fresh.select(*kept.columns))
    out = checkpointed(fresh)
    write_partitions(out, target, ["event_date"])
    if current is not None:
        present = {r[0].isoformat() for r in out.select("event_date").distinct().collect()}
        emptied = [d for d in dates if d not in present]
        clear_partitions(spark, target, "event_date", emptied, current.schema)


def upsert_rows(
    current: DataFrame,
    updates: DataFrame,
    keys: list[str],
    values: list[str],
    now=None,
) -> DataFrame:
    """Merge ``updates`` into ``current``: new keys inserted, existing values overwritten (never added).

    ``updated_at`` keeps its old value when a key is absent from the updates
    or its values are unchanged, else takes ``now`` (default: the write time).
    Update rows with a NULL key are refused.
    """
    now = F.current_timestamp() if now is None else now
    cur = current.select(*keys, *[F.col(v).alias(f"_cur_{v}") for v in values], F.col("updated_at").alias("_cur_at"))
    upd = updates.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_in_update"))
    joined = cur.join(upd, keys, "full")
    in_update = F.coalesce(F.col("_in_update"), F.lit(False))
    changed = None
    for v in values:
        diff = ~F.col(f"_new_{v}").eqNullSafe(F.col(f"_cur_{v}"))
        changed = diff if changed is None else (changed | diff)
    out_values = [F.when(in_update, F.col(f"_new_{v}")).otherwise(F.col(f"_cur_{v}")).alias(v) for v in values]
    updated_at = F.when(in_update & (changed | F.col("_cur_at").isNull()), now).otherwise(F.col("_cur_at"))
    return joined.select(*keys, *out_values, updated_at.cast("timestamp").alias("updated_at"))


def null_key_count(df: DataFrame, keys: list[str]) -> int:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return df.where(cond).limit(1).count()
