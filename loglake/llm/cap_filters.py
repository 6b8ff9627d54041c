"""Near-duplicate embeddings found with filters on spherical caps.

A filter is a direction; a vector passes it when their inner product exceeds a
bar.  Directions come from random product codes: each joins one codeword for every
half of the components, so that few codewords give many filters, and the passed
ones are listed from the halves' products without trying all.  Close vectors pass
common filters with near certainty.  Vectors are joined on filters, and every pair
that meets is checked by its cosine in double precision.

More vectors need more filters, of which each vector still passes equally many, so
a single code misses more pairs.  The number of codes therefore grows until a pair
right at the wanted cosine is missed by all of them with a chance of at most ``MISSED``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.common import other_columns, stored
from loglake.operators.components import connected_components
from loglake.llm.inner_product import finite

LEAST_CODES = 3
MISSED = 3e-7
SAMPLE_PAIRS = 20_000
FILTERS_PER_CODE = 8
FILTER_ROWS = 200
CELL_ROWS = 2000


class ProductCode:
    """Filters made of two codebooks, of which every unit vector passes ``FILTERS_PER_CODE``."""

    def __init__(self, number: int, dimensions: int, rows: int):
        random = np.random.default_rng([number, dimensions])
        wanted = max(rows * FILTERS_PER_CODE / FILTER_ROWS, 4 * FILTERS_PER_CODE)
        self.words = int(np.ceil(np.sqrt(wanted)))
        self.order = random.permutation(dimensions)
        self.cut = dimensions // 2
        books = [random.standard_normal((self.words, size)) for size in (self.cut, dimensions - self.cut)]
        # Each half of a filter has a length in proportion to its share of the components.
        self.books = [
            book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-12) * np.sqrt(book.shape[1] / dimensions)
            for book in books
        ]

    def passed(self, vectors: np.ndarray) -> np.ndarray:
        """The filters that each unit vector exceeds, one row of numbers per vector.

        The bar of a vector is its ``FILTERS_PER_CODE``-th highest product, so all
        vectors pass equally many.  Only the best codewords of both halves can
        reach it.
        """
        turned = vectors[:, self.order]
        halves = turned[:, : self.cut] @ self.books[0].T, turned[:, self.cut :] @ self.books[1].T
        count = min(FILTERS_PER_CODE, self.words)
        one, other = (np.argpartition(-half, count - 1, axis=1)[:, :count] for half in halves)
        left, right = np.take_along_axis(halves[0], one, 1), np.take_along_axis(halves[1], other, 1)
        products = (left[:, :, None] + right[:, None, :]).reshape(len(vectors), -1)
        numbers = (one[:, :, None] * self.words + other[:, None, :]).reshape(len(vectors), -1)
        best = np.argpartition(-products, FILTERS_PER_CODE - 1, axis=1)[:, :FILTERS_PER_CODE]
        return np.take_along_axis(numbers, best, 1)


def missed_by_one_code(rows: int, dimensions: int, cosine: float) -> float:
    """The share of random pairs with the given cosine that pass no common filter of a code."""
    random = np.random.default_rng([rows, dimensions])
    code, missed = ProductCode(0, dimensions, rows), 0
    for _ in range(0, SAMPLE_PAIRS, 100):
        ones, others = random.standard_normal((2, 100, dimensions))
        ones /= np.linalg.norm(ones, axis=1, keepdims=True)
        others -= (others * ones).sum(axis=1, keepdims=True) * ones
        others /= np.maximum(np.linalg.norm(others, axis=1, keepdims=True), 1e-12)
        others = cosine * ones + np.sqrt(max(1 - cosine**2, 0)) * others
        common = code.passed(ones)[:, :, None] == code.passed(others)[:, None, :]
        missed += 100 - int(common.any(axis=(1, 2)).sum())
    # One more of each kind keeps the share between 0 and 1.
    return (missed + 1) / (SAMPLE_PAIRS + 2)


def count_codes(rows: int, dimensions: int, cosine: float) -> int:
    """How many codes miss a pair at the cosine with a chance of at most ``MISSED`` together."""
    return max(LEAST_CODES, int(np.ceil(np.log(MISSED) / np.log(missed_by_one_code(rows, dimensions, cosine)))))


def list_filters(vectors: np.ndarray, rows: int, codes: int) -> list[list[int]]:
    """The numbers of all filters that each of the unit vectors passes, in order."""
    books = (ProductCode(number, vectors.shape[1], rows) for number in range(codes))
    passed = [book.passed(vectors) * codes + number for number, book in enumerate(books)]
    return np.sort(np.concatenate(passed, axis=1), axis=1).tolist()


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaling by the largest component first keeps squares from overflowing.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_meeting(linked: np.ndarray, passed: int, left: list, right: list) -> np.ndarray:
    """The links whose vectors share no filter with a number below ``passed``."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    earlier = {}
    for filters in [left[at] for at in rows] + [right[at] for at in columns]:
        for number in filters:
            if number < passed:
                earlier.setdefault(number, len(earlier))
    if not earlier:
        return linked

    def marks(lists: list, at: np.ndarray) -> np.ndarray:
        marked = np.zeros((len(at), len(earlier)), np.float32)
        for position, row in enumerate(at):
            marked[position, [earlier[number] for number in lists[row] if number < passed]] = 1
        return marked

    first = linked.copy()
    first[np.ix_(rows, columns)] &= marks(left, rows) @ marks(right, columns).T == 0
    return first


def compare_cell(cell: pd.DataFrame, passed: int, cosine: float) -> pd.DataFrame:
    """(node, links, label) for the vectors of one filter that are linked in this cell.

    A pair counts where its vectors meet first.  Linked vectors get a common
    label, the smallest node among them, so that no pairs need to be returned.
    """
    units, nodes = unit_rows(cell["embedding"]), cell["node"].to_numpy()
    weights, filters = cell["weight"].to_numpy(), cell["filters"].tolist()
    sides = cell["side"].to_numpy()
    left, right = np.flatnonzero(sides != 1), np.flatnonzero(sides != 0)
    linked = units[left] @ units[right].T >= cosine
    linked &= nodes[left][:, None] != nodes[right][None, :]
    if not linked.any():
        return pd.DataFrame({"node": [], "links": [], "label": []}, dtype="int64")
    first = _first_meeting(linked, passed, [filters[at] for at in left], [filters[at] for at in right])
    counts = np.zeros(len(cell), np.int64)
    counts[left] += first @ weights[right]
    if (sides != 2).any():
        counts[right] += weights[left] @ first
    labels = nodes.copy()
    while True:
        before = labels.copy()
        lowest = np.where(linked, labels[right][None, :], np.iinfo(np.int64).max).min(axis=1)
        labels[left] = np.minimum(labels[left], lowest)
        lowest = np.where(linked, labels[left][:, None], np.iinfo(np.int64).max).min(axis=0)
        labels[right] = np.minimum(labels[right], lowest)
        if (labels == before).all():
            break
    touched = np.union1d(left[linked.any(axis=1)], right[linked.any(axis=0)])
    return pd.DataFrame({"node": nodes[touched], "links": counts[touched], "label": labels[touched]})


def _cells(members: DataFrame) -> DataFrame:
    """Split the vectors of crowded filters into parts, and pair the parts.

    ``side`` is 0 or 1 for the two parts of a cell and 2 for a part with itself.
    """
    crowded = members.groupBy("filter").count().where(F.col("count") > CELL_ROWS)
    crowded = crowded.select("filter", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    split = members.join(crowded, "filter", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("part") == F.col("other"), 2).when(F.col("part") < F.col("other"), 0).otherwise(1)
    return split.select(
        "*", side.alias("side"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    ).drop("parts", "part", "other")


def _link(nodes: DataFrame, cosine: float) -> DataFrame:
    """(node, links, label) from every filter in which a vector has links."""
    total = nodes.count()
    # Every task has to number the filters alike, so the codes are counted here.
    codes = {row["width"]: count_codes(total, row["width"], cosine) for row in nodes.select("width").distinct().collect()}

    def passed(batches):
        for batch in batches:
            for width, rows in batch.groupby("width"):
                yield rows.assign(filters=list_filters(unit_rows(rows["embedding"]), total, codes[width]))

    schema = nodes.select("node", "weight", "width", "embedding").schema.add("filters", T.ArrayType(T.LongType()))
    listed = nodes.select("node", "weight", "width", "embedding").mapInPandas(passed, schema)
    members = stored(listed).select("*", F.explode("filters").alias("filter"))
    cells = _cells(members)
    tasks = 1 + total * max(codes.values(), default=0) * FILTERS_PER_CODE // (10 * CELL_ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [compare_cell(cell, key[0], cosine) for key, cell in rows.groupby(["filter", "low", "high", "width"]) if len(cell) > 1]
        found = [part for part in found if len(part)]
        return pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "label": []}, dtype="int64")

    group = F.pmod(F.hash("filter", "low", "high"), F.lit(tasks))
    return cells.groupBy(group).applyInPandas(compare, "node long, links long, label long")


def link_near_vectors(df: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Add n_links, component_id and kept to a table of vectors.

    Vectors are linked when their cosine, in double precision, reaches the bar.
    n_links counts the other rows linked directly, component_id is the smallest id
    reachable, and ``kept`` marks the rows with that id.  Equal vectors are linked
    and are compared with others only once.  Rows whose id or vector is null, or
    whose vector is zero, empty or holds null or non-finite components, link with
    nothing, as do vectors of different widths.  Other columns stay; those with
    the names of the added ones are replaced.
    """
    kept = [f"`{field.name}`" for field in other_columns(df, "n_links", "component_id", "kept")]
    sound = finite(f"`{vector_col}`") & F.exists(f"`{vector_col}`", lambda x: x != 0) & F.col(f"`{id_col}`").isNotNull()
    rows = df.select(
        F.struct(*kept).alias("row"),
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.when(sound, F.col(f"`{vector_col}`")).alias("embedding"),
    )
    nodes = rows.where("embedding is not null").groupBy("embedding").agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    nodes = stored(nodes.withColumn("width", F.size("embedding")))
    found = stored(_link(nodes, cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    facts = nodes.join(links, "node", "left").join(roots, "node", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    labelled = rows.join(facts, "embedding", "left")
    component = F.coalesce("component_id", "id")
    return labelled.select(
        "row.*",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
