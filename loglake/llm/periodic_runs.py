"""Stretches of text that repeat the same words four times or more.

A run of period q is a stretch in which words q apart are equal.  Periods are
looked for octave by octave, from ``scale`` up to twice as much.  Any run of such
a period holds a multiple of ``scale``, a boundary, from which 2 * scale words are
repeated q words later.  Texts are cut into overlapping tiles of a length that
suits the octave; those in which such a repetition occurs are dealt out, however
long their document is, and solved on their own: Z-functions from each boundary,
forwards and backwards, tell how far the words go on repeating.  The fragments of
each document and period are then put together to whole runs.

If two periods of an octave fit at one boundary, their common divisor fits as
well: neither is the smallest period of a run, and a lower octave has that one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.common import RollingHash, mix64, other_columns, row_key, small_batches, split_words, stored

REPEATS = 4
TILE_BOUNDARIES = 32


def repeating_boundaries(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(scale, boundaries) of each octave: where 2 * scale words recur once, scale to 2 * scale words later."""
    scale, blocks = 1, words
    while REPEATS * scale <= longest:
        blocks = mix64(blocks[:-scale] * np.uint64(0x9E3779B97F4A7C15) + blocks[scale:])  # of 2 * scale words
        starts = blocks[: max(0, len(blocks) - scale) : scale]
        later = np.zeros(len(starts) * scale, np.uint64)
        rest = blocks[scale : scale + len(later)]
        later[: len(rest)] = rest
        hits = np.count_nonzero(later.reshape(-1, scale) == starts[:, None], axis=1)
        if (hits == 1).any():
            yield scale, np.flatnonzero(hits == 1) * scale
        scale *= 2


def cut_tiles(texts: list[np.ndarray]) -> list[list[tuple[int, int, bytes]]]:
    """(scale, start, words) of the tiles of each text that may hold a run; words are numbered within a tile.

    The texts are searched as one line, with a word between them that nothing repeats.
    """
    between = mix64(np.arange(1, len(texts) + 1, dtype=np.uint64))
    line = np.concatenate([part for text, end in zip(texts, between) for part in (text, [end])], dtype=np.uint64)
    stops = np.cumsum([len(text) + 1 for text in texts]) - 1
    tiles = [[] for _ in texts]
    for scale, boundaries in repeating_boundaries(line, max(map(len, texts))):
        stride = TILE_BOUNDARIES * scale
        places = np.stack([np.searchsorted(stops, boundaries), boundaries // stride])
        for at, tile in np.unique(places, axis=1).T.tolist():
            first, stop = int(stops[at]) - len(texts[at]), int(stops[at])
            start = max(first, tile * stride - scale)
            part = line[start : min(stop, (tile + 1) * stride + 5 * scale)]
            tiles[at].append((scale, start - first, np.unique(part, return_inverse=True)[1].astype("<i4").tobytes()))
    return tiles


def z_function(items: list[int]) -> list[int]:
    """For each place, how many items from there on equal those at the beginning."""
    size = len(items)
    reach = [size] + [0] * (size - 1)
    left = right = 0
    for at in range(1, size):
        same = min(right - at, reach[at - left]) if at < right else 0
        while at + same < size and items[same] == items[at + same]:
            same += 1
        reach[at] = same
        if at + same > right:
            left, right = at, at + same
    return reach


def solve_tile(words: list[int], scale: int) -> list[tuple[int, int, int]]:
    """(period, start, stop): stretches whose words recur a period later, around each boundary of the tile."""
    found = []
    for at in range(0, len(words) - 3 * scale + 1, scale):
        ahead = z_function(words[at : at + 5 * scale])
        periods = [shift for shift in range(scale, min(2 * scale, len(ahead))) if ahead[shift] >= 2 * scale]
        if len(periods) != 1:
            continue
        (period,) = periods
        stretch = period + ahead[period]
        if any(shift + ahead[shift] >= stretch for shift in range(1, period)):
            continue  # a multiple of a shorter period
        behind = z_function(words[max(0, at - scale) : at + period][::-1])[period] if at else 0
        start, stop = at - behind, at + ahead[period]
        if found and found[-1][0] == period and start <= found[-1][2]:
            start = found.pop()[1]
        found.append((period, start, stop))
    return found


def _tiled(docs: DataFrame, repeating: bool) -> DataFrame:
    """The documents that have tiles, with them, or only those without."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash()
        for batch in small_batches(batches):
            tiles = cut_tiles([hashes.words((text or "").encode()) for text in batch["text"].to_pylist()])
            keep = pa.array([bool(found) == repeating for found in tiles])
            if repeating:
                rows = [[{"scale": scale, "start": start, "words": part} for scale, start, part in found] for found in tiles]
                batch = pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, tile_type)], [*batch.schema.names, "tiles"])
            yield batch.filter(keep)

    tile_type = pa.list_(pa.struct([("scale", pa.int64()), ("start", pa.int64()), ("words", pa.binary())]))
    tile = T.StructType().add("scale", "long").add("start", "long").add("words", "binary")
    tiles = [T.StructField("tiles", T.ArrayType(tile))] if repeating else []
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *tiles]))


def find_runs(tiles: DataFrame, least_words: int) -> DataFrame:
    """(key, runs) from the tiles (key, scale, start, words) of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [
                (key, period, offset + start, offset + stop)
                for key, scale, offset, words in zip(*(column.to_pylist() for column in batch.columns))
                for period, start, stop in solve_tile(np.frombuffer(words, "<i4").tolist(), scale)
            ]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["key", "period", "start", "stop"])

    fragments = tiles.mapInArrow(run, "key long, period long, start long, stop long")
    in_order = Window.partitionBy("key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("start") > reached)).cast("int")
    numbered = fragments.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order))
    runs = numbered.groupBy("key", "period", "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.withColumn("length", F.col("stop") - F.col("start") + F.col("period"))
    runs = runs.where((F.col("length") >= least_words) & (F.col("length") >= REPEATS * F.col("period")))
    listed = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    return listed.select("key", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))


def collapse_runs(df: DataFrame, least_words: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of at least four periods and ``least_words`` words, and keep one period of each.

    Words are runs of characters other than ASCII white space, and runs are as
    long as they can be.  Returns the other columns with runs (start, length and
    period in words, by start and period) and kept (the words that no run has
    after its first period, joined by one space); columns of these names are
    replaced.  A null text has no words.  Repeated rows are treated alike.
    """
    fields = [*other_columns(df, text_col, "runs", "kept")]
    docs = df.select(F.struct(*(f"`{field.name}`" for field in fields)).alias("row"), F.col(f"`{text_col}`").alias("text"), row_key(f"`{id_col}`", f"`{text_col}`").alias("key"))
    none = F.array().cast("array<struct<start: long, length: long, period: long>>")

    repeating = stored(_tiled(docs, True))
    # Solving a tile takes long for its size, so the number of tasks doesn't follow the bytes.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = repeating.select("key", F.inline("tiles")).repartition(tasks, "key", "start")
    runs = find_runs(tiles, least_words)
    found = repeating.join(runs, "key", "left").select("row", "text", F.coalesce("runs", none).alias("runs"))
    rows = found.union(_tiled(docs, False).select("row", "text", none.alias("runs")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept = []
            for text, found in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                words = split_words(text)
                if found:
                    marks = np.zeros(len(words) + 1, np.int64)
                    np.add.at(marks, [r["start"] + r["period"] for r in found], 1)
                    np.add.at(marks, [r["start"] + r["length"] for r in found], -1)
                    words = [words[at] for at in np.flatnonzero(np.cumsum(marks[:-1]) == 0).tolist()]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["runs"], pa.array(kept, pa.string())], ["row", "runs", "kept"])

    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("runs", rows.schema["runs"].dataType), T.StructField("kept", T.StringType())])
    return rows.mapInArrow(run, schema).select("row.*", "runs", "kept")
