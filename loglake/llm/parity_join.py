"""Near-duplicate documents by Jaccard similarity of word shingles, joined on parity sketches.

A document's shingles are spread over blocks by hash, and each block keeps the XOR
of its shingles' hashes.  Every shingle that two documents don't share changes one
block, so the number of differing blocks is at most the symmetric difference of the
sets.  Similar documents of one size band have fewer differences than there are
blocks: some block must be equal, and the join on equal blocks finds the pair.

Large sets have more equal blocks than are needed, so ``PROBES`` blocks are joined.
A pair at the threshold shares each with a chance of 0.37 or more, and none of them,
so that it is missed, with a chance below one in a million.  An exact join uses
shingles instead: of the quarter of its shingles with the smallest hashes, and one
more, a set shares at least one with every similar set.

A finer sketch has one parity bit per hash value.  Its Hamming distance is again at
most the symmetric difference.  Documents that meet in a block are compared by these
sketches on the spot, so only pairs that can be similar become rows.  The rest are
compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.common import (
    RollingHash,
    binary_lists,
    mix64,
    other_columns,
    row_key,
    run_hashes,
    small_batches,
    stored,
)
from loglake.operators.components import connected_components

PROBES = 36

# A crowded block is split into cells of about so many documents.
CELL_ROWS = 2000
PAIRS_AT_ONCE = 100_000


def shingle_set(text: str | None, width: int, hashes: RollingHash) -> np.ndarray:
    """Sorted fingerprints of a text's distinct shingles; a shorter text is one shingle."""
    words = hashes.words((text or "").encode().lower())
    return np.unique(run_hashes(words, min(width, len(words)))) if len(words) else words


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of the non-empty blocks, for the bands in which the set can meet a similar one."""
    size = len(shingles)
    top = 1 << (size - 1).bit_length()
    keys = []
    for band in [top, 2 * top] if 100 * size > percent * top else [top]:
        # Of two similar sets with at most `band` shingles, at most this many lie in one only.
        differences = 2 * band * (100 - percent) // (100 + percent)
        blocks = differences + 1
        used = min(blocks, PROBES)
        for turn in range(-(-PROBES // blocks) if differences else 1):
            salt = mix64(np.array([(band << 8) + turn], np.uint64))
            mixed = mix64(shingles ^ salt)
            block = ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
            mixed, block = mixed[block < used], block[block < used]
            parity = np.zeros(used, np.uint64)
            np.bitwise_xor.at(parity, block, mixed)
            filled = np.flatnonzero(np.bincount(block, minlength=used))
            keys.append(mix64(parity[filled] + mix64(salt + filled.astype(np.uint64))))
    return np.concatenate(keys)


def smallest_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """So many shingles that all sets of the given similarity have one of them in common."""
    count = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return mix64(np.sort(mix64(shingles))[:count])


def parity_bits(shingles: np.ndarray) -> bytes:
    """The parity of the shingles at each of 4 to 8 bits per shingle, a power of two in all."""
    width = max(8, 4 << (len(shingles) - 1).bit_length())
    places = (mix64(~shingles) & np.uint64(width - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=width).astype(np.uint8) & 1).tobytes()


def _sketch(docs: DataFrame, width: int, percent: int, exact: bool) -> DataFrame:
    """(key, size, node, blocks, bits) of every document; equal sets have the same node."""

    keys = smallest_shingles if exact else block_keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash()
        for batch in small_batches(batches):
            sizes, nodes, blocks, bits = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, width, hashes)
                sizes.append(len(shingles))
                nodes.append(int(mix64(shingles).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None)
                blocks.append(keys(shingles, percent).tobytes() if len(shingles) else b"")
                bits.append(parity_bits(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    binary_lists(blocks, "<i8", pa.int64()),
                    pa.array(bits, pa.binary()),
                ],
                ["key", "size", "node", "blocks", "bits"],
            )

    return docs.select("key", "text").mapInArrow(run, "key long, size long, node long, blocks array<long>, bits binary")


class Sketches:
    """The sets of a batch, compared pair by pair by size and parity bits."""

    def __init__(self, sizes: np.ndarray, bits: list[bytes]):
        self.sizes = sizes
        self.widths = np.array([len(one) for one in bits], np.int64)
        self.rows = np.zeros(len(bits), np.int64)
        self.tables = {}
        for width in np.unique(self.widths).tolist():
            own = np.flatnonzero(self.widths == width)
            self.rows[own] = np.arange(len(own))
            self.tables[width] = np.frombuffer(b"".join(bits[at] for at in own.tolist()), np.uint8).reshape(len(own), width)

    def _folded(self, members: np.ndarray, own: int, width: int) -> np.ndarray:
        """Places that fall together when a sketch is folded have the XOR of their parities."""
        rows = self.tables[own][self.rows[members]]
        rows = rows if own == width else np.bitwise_xor.reduce(rows.reshape(len(rows), -1, width), axis=1)
        return rows.view(np.uint64) if width % 8 == 0 else rows

    def may_be_similar(self, ones: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
        """For pairs of members, whether their sketches leave the similarity possible."""
        apart = np.zeros(len(ones), np.int64)
        widths = self.widths[ones] * (1 << 32) + self.widths[others]
        for both in np.unique(widths).tolist():
            at, (left, right) = np.flatnonzero(widths == both), divmod(both, 1 << 32)
            width = min(left, right)
            differ = self._folded(ones[at], left, width) ^ self._folded(others[at], right, width)
            apart[at] = np.bitwise_count(differ).sum(axis=1, dtype=np.int64)
        # Sets of n shingles together that differ in d share (n - d) / 2 of a union of (n + d) / 2.
        return (100 + percent) * apart <= (100 - percent) * (self.sizes[ones] + self.sizes[others])


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose parity bits leave the similarity possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            sizes = np.concatenate([batch["size_a"].to_numpy(), batch["size_b"].to_numpy()])
            both = Sketches(sizes, batch["bits_a"].to_pylist() + batch["bits_b"].to_pylist())
            at = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(both.may_be_similar(at, at + batch.num_rows, percent)))

    for end in ("a", "b"):
        side = sketches.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("bits").alias(f"bits_{end}"))
        pairs = pairs.join(side, end)
    return pairs.mapInArrow(run, "a long, b long")


def meeting_pairs(cell: np.ndarray, asks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all (asking row, other row) of a cell, some at a time; rows are in order of cell and asks."""
    askers = np.flatnonzero(asks)
    others = np.flatnonzero(~asks)
    first = np.searchsorted(cell[others], cell[askers])
    counts = np.searchsorted(cell[others], cell[askers], "right") - first
    ends = np.cumsum(counts)
    begun = 0
    while begun < len(askers):
        stop = max(begun + 1, int(np.searchsorted(ends, (ends[begun - 1] if begun else 0) + PAIRS_AT_ONCE, "right")))
        count = counts[begun:stop]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(askers[begun:stop], count), others[np.repeat(first[begun:stop], count) + within]
        begun = stop


def _meet(parts: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of a block that lie in different parts and may be similar.

    Documents outside the main part of their block ask all others.  The others of
    a crowded block are dealt out over cells, and those that ask go to every cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            cells, asks, node, size, part, main = (batch[name].to_numpy(zero_copy_only=False) for name in ("cell", "asks", "node", "size", "part", "main"))
            cell = np.cumsum(np.diff(cells, prepend=cells[:1]) != 0)
            members = Sketches(size, batch["bits"].to_pylist())
            for ones, others in meeting_pairs(cell, asks):
                near = 100 * np.minimum(size[ones], size[others]) >= percent * np.maximum(size[ones], size[others])
                once = (part[others] == main[others]) | (node[ones] < node[others])
                keep = near & once & (part[ones] != part[others])
                ones, others = ones[keep], others[keep]
                found = members.may_be_similar(ones, others, percent)
                ends = node[ones[found]], node[others[found]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])
            # Rows that ask can follow in the next batch.
            rest = batch.filter(pa.array((cell == cell[-1]) & ~asks))

    sizes = parts.groupBy("block").agg(F.ceil(F.count("*") / CELL_ROWS).alias("cells"))
    rows = parts.join(sizes, "block").join(sketches.select("node", "bits"), "node")
    own = F.array(F.struct(F.pmod(F.xxhash64("node"), F.col("cells")).alias("number"), F.lit(False).alias("asks")))
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1), lambda number: F.struct(number.alias("number"), F.lit(True).alias("asks")))
    placed = F.when(F.col("part") == F.col("main"), own).otherwise(F.concat(own, every))
    rows = rows.select("block", "node", "size", "part", "main", "bits", F.inline(placed))
    rows = rows.select(F.xxhash64("block", "number").alias("cell"), "asks", "node", "size", "part", "main", "bits")
    return rows.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(run, "a long, b long").distinct()


def _verify(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known, left = RollingHash(), None, np.zeros(0, np.uint64)
        for batch in small_batches(batches):
            keep = []
            for first, one, other in zip(*(column.to_pylist() for column in (batch["a"], batch["text_a"], batch["text_b"]))):
                if first != known:
                    known, left = first, shingle_set(one, width, hashes)
                right = shingle_set(other, width, hashes)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of_b = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    both = of_b.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _vote(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node with the leader that it meets in most blocks.

    A block is led by the node whose blocks are the most common.
    """
    leaders = members.groupBy("block").agg(F.max_by("node", F.struct("score", "node")).alias("leader"))
    votes = members.join(leaders, "block").where("node <> leader")
    chosen = votes.groupBy("node", "leader").count().groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    return chosen.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _ask_main_part(parts: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node outside the main part of a block with one node inside, another one in each block."""
    inside = parts.where("part = main").groupBy("block").agg(F.max_by("node", F.xxhash64("block", "node")).alias("other"))
    asking = parts.where("part <> main").join(inside, "block")
    return asking.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _parted(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of blocks that hold several parts, the components of the links so far, with the main part of each."""
    roots = connected_components(links).withColumnRenamed("root", "part")
    parts = members.join(roots, "node", "left").withColumn("part", F.coalesce("part", "node"))
    per_part = parts.groupBy("block", "part").count()
    main = per_part.groupBy("block").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"))
    return stored(parts.join(main.where("parts > 1").drop("parts"), "block"))


def find_links(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect exactly what the similarity connects.

    Copies are one node.  Of all documents with an equal block only those in
    different components need comparing.  So each one is compared first with a
    leader of its blocks, the document whose blocks are the most common: the edited
    copies of a text are often closer to it than to each other.  Those outside the
    main component of a block are then compared with one of its documents, another
    in each block, and only what is still apart with all documents of its blocks.
    """
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.first("size").alias("size"), F.first("blocks").alias("blocks"), F.first("bits").alias("bits")
    )
    blocks = nodes.select("node", "size", F.explode("blocks").alias("block"))
    shared = blocks.groupBy("block").agg(F.count("*").alias("common")).where("common > 1")
    members = stored(blocks.join(shared, "block"))
    involved = stored(nodes.drop("blocks").join(members.select("node").distinct(), "node", "left_semi"))
    texts = stored(docs.join(involved.select("node", "key"), "key").select("node", "text").dropDuplicates(["node"]))

    score = members.groupBy("node").agg(F.sum("common").alias("score"))
    members = members.drop("common").join(score, "node")
    first = stored(_verify(_close(_vote(members), involved, percent), texts, width, percent))
    parts = _parted(members, first)
    second = stored(_verify(_close(_ask_main_part(parts), involved, percent), texts, width, percent))
    links = first.union(second)
    # Blocks that one part fills are done with.
    parts = _parted(parts.select("block", "node", "size"), links)
    return links.union(_verify(stored(_meet(parts, involved, percent)), texts, width, percent))


def _label(docs: DataFrame, width: int, percent: int, exact: bool) -> DataFrame:
    """(key, size, root) of every different key; linked documents have the same root, and those without words none."""
    sketches = stored(_sketch(docs, width, percent, exact))
    members = sketches.select("key", "size", "node").dropDuplicates(["key"])
    roots = connected_components(find_links(docs, sketches, width, percent))
    return members.join(roots, "node", "left").select("key", "size", F.coalesce("root", "node").alias("root"))


def join_similar(
    df: DataFrame,
    width: int = 5,
    percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
    exact: bool = False,
) -> DataFrame:
    """Add n_shingles and component_id, the smallest id that a document reaches by links.

    The text itself is not returned, as it need not be moved.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a document's set holds its distinct shingles of ``width`` words, or all
    its words as one if there are fewer.  Two documents are linked when their sets
    share at least ``percent`` percent of their union.  A text without words is
    linked with nothing; its component is its own id.  Columns named
    n_shingles or component_id are replaced.  ``exact`` misses no link for certain,
    and moves more data.
    """
    kept = [f"`{field.name}`" for field in other_columns(df, text_col, "n_shingles", "component_id")]
    docs = df.select(F.struct(*kept).alias("row"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    docs = docs.withColumn("key", row_key("id", "text"))
    labels = _label(docs.select("key", "text"), width, percent, exact)
    rows = docs.drop("text").join(labels, "key")
    smallest = docs.select("key", "id").join(labels, "key").groupBy("root").agg(F.min("id").alias("smallest"))
    rows = rows.join(smallest, "root", "left")
    component = F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id"))
    return rows.select("row.*", F.col("size").alias("n_shingles"), component.alias("component_id"))


def keep_one_of_similar(
    df: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", exact: bool = False
) -> DataFrame:
    """One row of each group of documents that ``join_similar`` links, with all of its columns.

    The row with the smallest id stays, and one without an id only where none has
    any.  Rows that share the id are told apart by their content, and of rows that
    are equal throughout one stays.  Texts without words are linked with nothing,
    so only such equal rows are dropped among them.
    """
    names = [f"`{name}`" for name in df.columns]
    docs = df.select(F.struct(*names).alias("row"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    docs = docs.select("row", "id", "text", row_key("id", "text").alias("key"), row_key("row").alias("copy"))
    labels = _label(docs.select("key", "text"), width, percent, exact)
    group = F.coalesce("root", "copy")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "copy")
    first = docs.select("key", "id", "copy").join(labels, "key").groupBy(group).agg(F.min(order).alias("first"))
    # Equal rows become one before they meet, so that no task gets all of them.
    return docs.select("copy", "row").dropDuplicates(["copy"]).join(first.select("first.copy"), "copy", "left_semi").select("row.*")
