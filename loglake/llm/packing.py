"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

The packing is planned over the histogram of piece lengths, which has at most
``capacity`` rows however large the corpus is.  The plan says which ranks within
a length go to which sequences and offsets; every piece then finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.bpe import SPLIT_PATTERN, byte_characters
from loglake.llm.common import map_batches, other_columns
from loglake.session import checkpointed

PIECE_FIELDS = [
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
]
PLAN_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, offset long"


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a ``tokenizers`` file of byte-level BPE, whose ids follow its merges."""
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    values = {chr(character): value for value, character in byte_characters().items()}
    ranks = {bytes(map(values.__getitem__, token)): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def tokenize(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, text_col: str = "text"
) -> DataFrame:
    """Cut each document's ids, ended by ``end_id``, into pieces of at most ``capacity``.

    The tokenizer file must describe a byte-level vocabulary.  Only documents
    longer than the capacity are cut; their first piece takes the remainder, so
    that all later ones are full.  A null or empty text has the end id alone.
    Returns the other columns with piece, start, length and ids (little-endian
    32-bit numbers); columns of these names are replaced.
    """
    kept = other_columns(docs, text_col, *(field.name for field in PIECE_FIELDS))
    names = [field.name for field in kept]
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def convert():
        encoder = text_encoder(tokenizer_json)

        def function(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, pieces, starts, lengths, parts = [], [], [], [], []
            for row, text in enumerate(batch.column(len(names)).to_pylist()):
                ids = np.array([*encoder.encode_ordinary(text or ""), end_id], "<u4").tobytes()
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    parts.append(ids[4 * start : 4 * stop])
            columns = [batch.column(at).take(pa.array(rows, pa.int32())) for at in range(len(names))]
            columns += [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(parts, pa.binary())], [*names, *(field.name for field in PIECE_FIELDS)]
            )

        return function

    columns = [f"`{name}`" for name in [*names, text_col]]
    return map_batches(docs.select(*columns), convert, T.StructType([*kept, *PIECE_FIELDS]))


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, each where the least room is left.

    Sequences with equal room are handled as one run, so the work depends on
    the number of lengths alone.  Returns rows (length, first_rank, end_rank,
    first_sequence, offset): piece ``first_rank + i`` of that length goes to
    sequence ``first_sequence + i``.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    runs: list[tuple[int, int, int]] = []  # (room left, first sequence, number of sequences), ordered
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(runs, (length,))
            if at < len(runs):
                room, first, size = runs.pop(at)
            else:
                per_sequence = capacity // length
                room, first, size = capacity, opened, -(-(total - rank) // per_sequence)
                opened += size
            layers = min(room // length, total - rank)
            used = min(size, (total - rank) // layers)
            for layer in range(layers):
                plan.append((length, rank, rank + used, first, capacity - room + layer * length))
                rank += used
            if used < size:
                insort(runs, (room, first + used, size - used))
            if room > layers * length:
                insort(runs, (room - layers * length, first, used))
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, rows_per_group: int = 1_000_000) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Within a sequence the pieces lie without gaps from offset 0.  Equal pieces
    are interchangeable; a table without rows gives no rows.  Ranks are counted
    in groups of bounded size, because one length may hold most of all pieces.
    Columns named sequence_id or offset are replaced.
    """
    kept = [f"`{field.name}`" for field in other_columns(pieces, "sequence_id", "offset")]
    rows = checkpointed(pieces.select(*kept))
    spark = rows.sparkSession
    counts = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), PLAN_SCHEMA)

    groups = 32 + sum(counts.values()) // rows_per_group
    rows = rows.select(F.struct("*").alias("row"), F.col("length").alias("_length"))
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy("_length", "_group")
        .count()
        .select("_length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    )
    in_group = Window.partitionBy("_length", "_group").orderBy(F.xxhash64("row"))
    ranked = (
        rows.withColumn("_number", F.row_number().over(in_group))
        .join(bases, ["_length", "_group"])
        .withColumn("_rank", F.col("_base") + F.col("_number") - 1)
    )
    # The plan has a few rows per length, so its size is bound by the capacity.
    slots = F.broadcast(plan)
    placed = ranked.join(
        slots,
        (ranked["_length"] == slots["length"])
        & (ranked["_rank"] >= slots["first_rank"])
        & (ranked["_rank"] < slots["end_rank"]),
    )
    return placed.select(
        "row.*", (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), slots["offset"]
    )
