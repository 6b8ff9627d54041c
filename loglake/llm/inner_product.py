"""Exact top-k search by integer inner product, term at a time over blocks of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector exists and has neither null nor non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound, F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width), np.int64)
    for at, vector in enumerate(vectors):
        rows[at, : len(vector)] = vector
    return rows


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one block for each query.

    The block is turned into postings, one list of (row, weight) per term.  A
    query adds its weighted lists into an array of scores, one term at a time.
    """
    ids = rows["vec_id"].to_numpy()
    matrix = _matrix(rows["weights"])
    postings = []
    for term in range(matrix.shape[1]):
        weights = matrix[:, term]
        listed = np.flatnonzero(weights)
        postings.append((slice(None) if len(listed) == len(ids) else listed, weights[listed]))
    found = []
    for query_id, weights in zip(queries["vec_id"], queries["weights"]):
        scores = np.zeros(len(ids), np.int64)
        for (listed, values), weight in zip(postings, weights):
            if weight:
                scores[listed] += weight * values
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            bar = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= bar]
        best = others[np.lexsort((ids[others], -scores[others]))][:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, block_rows: int = 16384, query_rows: int = 2048
) -> DataFrame:
    """The k other vectors with the highest inner product for every query.

    Both tables have vec_id and embedding; components become
    ``floor(scale * x)``.  A vector whose squares then sum up to 2**62 or more is
    an error, since scores could leave 64 bits.  Ties go to the smaller vec_id.
    Rows whose vec_id or vector is null, or whose vector holds null or non-finite
    components, take no part; a vector shorter than another counts as ending in
    zeros.  Rows with the query's vec_id are never its results.  All queries
    meet all rows, in blocks of bounded size spread over the cluster.
    """

    def weighted(df: DataFrame) -> DataFrame:
        weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        sound = df.where(finite("embedding") & F.col("vec_id").isNotNull()).select("vec_id", weights.alias("weights"))
        # No inner product, nor a part of it, exceeds the largest sum of squares.
        squares = F.aggregate("weights", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        refused = F.raise_error(F.concat(F.lit("components too large for exact scores: vec_id "), "vec_id")).cast("array<bigint>")
        return sound.withColumn("weights", F.when(squares < 2.0**62, F.col("weights")).otherwise(refused))

    rows, asked = weighted(vectors), weighted(queries)
    row_blocks = 1 + rows.count() // block_rows
    query_blocks = 1 + asked.count() // query_rows

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "weights"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = rows.select("*", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    asked = asked.select("*", every(row_blocks).alias("row_block"), block(query_blocks).alias("query_block"))
    cell = ["row_block", "query_block"]
    best = (
        asked.groupBy(*cell)
        .cogroup(rows.groupBy(*cell))
        .applyInPandas(lambda left, right: search_block(left, right, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
