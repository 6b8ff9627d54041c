"""Helpers that several operators of this package share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.session import run_dir

BATCH_ROWS = 100

_INSIDE_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# A space that touches another white-space character, or the end of the text.
_BLANK_RUN = re.compile(r" (?:\s|\Z)|\s |\A ")
_BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when it is full."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that nearby inputs give unrelated outputs."""
    with np.errstate(over="ignore"):
        x = values ^ (values >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x = x * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class RollingHash:
    """Fingerprints of all parts of a text from running sums of weighted bytes."""

    def __init__(self, size: int = 1 << 20):
        self.values = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        self._grow(size)

    def _grow(self, size: int) -> None:
        base = 0x9E3779B97F4A7C15
        step, back = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        self.weights, self.inverse = np.cumprod(step), np.cumprod(back)

    def sums(self, text: np.ndarray) -> np.ndarray:
        if len(text) >= len(self.weights):
            self._grow(2 * len(text))
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[text] * self.weights[: len(text)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64((sums[stops] - sums[starts]) * self.inverse[starts])

    def words(self, text: bytes, segment: int = 1 << 19) -> np.ndarray:
        """Fingerprints of the words that ``split_words`` finds, a segment of the text at a time."""
        found, offset, size = [], 0, segment
        while offset < len(text):
            part = np.frombuffer(text, np.uint8, min(size, len(text) - offset), offset)
            edges = np.flatnonzero(np.diff(_INSIDE_WORD[part], prepend=False, append=False))
            starts, stops = edges[::2], edges[1::2]
            if offset + len(part) < len(text) and len(starts) and stops[-1] == len(part):
                # The last word may go on: the next segment starts with it.
                if starts[-1] == 0:
                    size *= 2
                    continue
                offset, starts, stops = offset + int(starts[-1]), starts[:-1], stops[:-1]
            else:
                offset += len(part)
            found.append(self.spans(self.sums(part), starts, stops))
            size = segment
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (text or "").encode().split()


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of all runs of ``width`` words, by doubling the length covered."""
    spans, reach = hashes, 1
    while reach < width:
        step = min(reach, width - reach)
        spans = mix64(spans[:-step] * np.uint64(0x9E3779B97F4A7C15) + spans[step:])
        reach += step
    return spans


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    lowest, reach = values, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    count = len(values) - width + 1
    return np.minimum(lowest[:count], lowest[width - reach : width - reach + count])


class SpacedEncoder:
    """Token ids of whole texts from an encoder of short strings.

    Byte-level vocabularies split a text before each single space that stands
    between two other characters, so the stretches between such spaces can be
    encoded one by one.  Stretches already seen are looked up.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 500_000):
        self.encode = encode
        self.limit = limit
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """The stretches without their leading space; the first one is marked by two spaces."""
        if _BLANK_RUN.search(text):
            first, *rest = _BEFORE_SINGLE_SPACE.split(text)
            return ["  " + first, *(stretch[1:] for stretch in rest)]
        stretches = text.split(" ")
        stretches[0] = "  " + stretches[0]
        return stretches

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for a null or empty one."""
        if len(self.known) > self.limit:
            self.known.clear()
        split = [self._stretches(text) if text else [] for text in texts]
        ids = [list(map(self.known.get, stretches)) for stretches in split]
        missing = {
            stretch
            for stretches, found in zip(split, ids)
            if None in found
            for stretch, number in zip(stretches, found)
            if number is None
        }
        new = list(missing)
        spelled = [stretch[2:] if stretch.startswith("  ") else " " + stretch for stretch in new]
        self.known.update(zip(new, self.encode(spelled)))
        return [
            b"".join(map(self.known.__getitem__, stretches) if None in found else found)
            for stretches, found in zip(split, ids)
        ]


def cut_ids(flat: np.ndarray, sizes: Iterable[int]) -> list[bytes]:
    """Consecutive runs of ``flat`` with the given sizes, as little-endian 32-bit numbers."""
    raw, ends = flat.astype("<i4").tobytes(), accumulate((4 * size for size in sizes), initial=0)
    return [raw[start:end] for start, end in pairwise(ends)]


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content.

    It stands in for the id wherever ids may be null or repeat.  Among n
    different rows about n * n / 2**65 pairs share a key by chance.
    """
    return F.xxhash64(*columns)


def other_columns(df: DataFrame, *replaced: str) -> list[T.StructField]:
    """The fields of ``df`` without those that an operator replaces (names compare without case)."""
    names = {name.lower() for name in replaced}
    return [field for field in df.schema.fields if field.name.lower() not in names]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table in the shared folder and read back.

    Cuts the lineage like a checkpoint, so lost executors cost no repeated work.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, which bound the memory of what is made from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(
    df: DataFrame, convert: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: T.StructType
) -> DataFrame:
    """Run a batch function over small Arrow batches; ``convert()`` prepares it once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = convert()
        for batch in small_batches(batches):
            yield function(batch)

    return df.mapInArrow(run, schema)


def binary_lists(values: list[bytes], dtype: str, arrow_type: pa.DataType) -> pa.ListArray:
    """A list column from rows given as raw numbers."""
    width = np.dtype(dtype).itemsize
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(value) // width for value in values], out=offsets[1:])
    flat = np.frombuffer(b"".join(values), dtype=dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=arrow_type))
