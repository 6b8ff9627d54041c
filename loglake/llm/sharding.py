"""Random order and shards for a table that fits in no memory, in two passes.

The first pass scatters all rows over buckets that each fit in memory, by seeded
hashes.  The second one shuffles every bucket with the Fisher-Yates method that
Spark's ``shuffle`` uses, and writes it to its shard.  Any order of the rows of a
shard is then equally likely.

The id of a row and the number of shards decide its shard: of all shards, the one
with the largest hash of shard and id.  A further shard only takes over the rows
for which its own hash is the largest, and no row moves between the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.common import other_columns

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the largest hash for a key."""
    drawn = [F.struct(F.xxhash64(F.lit(seed), F.lit(shard), key), F.lit(shard).alias("shard")) for shard in range(shards)]
    return (F.greatest(*drawn) if shards > 1 else drawn[0])["shard"]


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all rows in random order to ``path``, one folder per shard, and return them as written.

    Added are shard, bucket and position, by which ``number_slots`` numbers the
    rows of a shard, and grown_shard, the shard if there were one more.  Columns of
    these names are replaced.
    Rows that repeat an id share its shard, but not its bucket.  A row without an
    id goes by its text; null and empty texts count as one byte.  ``df`` has to
    list its rows in the same order whenever it is read, as stored tables do, since
    their places tell repeated rows apart.
    """
    kept = [f"`{field.name}`" for field in other_columns(df, "shard", "grown_shard", "bucket", "position")]
    size = F.coalesce(F.octet_length(f"`{text_col}`"), F.lit(0)) + 1
    (total,) = df.agg(F.sum(size.cast("long"))).first()
    buckets = math.ceil((total or 1) / (shards * bucket_bytes))

    key = F.coalesce(F.xxhash64(F.when(F.col(f"`{id_col}`").isNotNull(), F.col(f"`{id_col}`").cast("string"))), F.lit(0))
    key = F.when(F.col(f"`{id_col}`").isNull(), F.xxhash64(f"`{text_col}`")).otherwise(key)
    scattered = df.select(
        F.struct(*kept).alias("row"),
        shard_of(key, shards, seed).alias("shard"),
        shard_of(key, shards + 1, seed).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).cast("int").alias("bucket"),
    )
    groups = scattered.repartition(shards * buckets, "shard", "bucket").groupBy("shard", "bucket")
    shuffled = groups.agg(F.shuffle(F.collect_list(F.struct("row", "grown_shard")), seed).alias("rows"))
    placed = shuffled.select("shard", "bucket", F.posexplode("rows").alias("position", "entry"))
    placed = placed.select("entry.row.*", "entry.grown_shard", "shard", "bucket", "position")
    placed.sortWithinPartitions("shard", "bucket", "position").write.partitionBy("shard").parquet(path)

    return df.sparkSession.read.schema(placed.schema).parquet(path)


def number_slots(rows: DataFrame) -> DataFrame:
    """Replace bucket and position of written rows by slot, the place in the shard, from 0 without gaps.

    The rows are joined with the sizes of all buckets, so pass only the columns that are needed.
    """
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    numbered = rows.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("position"))
    return numbered.drop("bucket", "position", "start")
