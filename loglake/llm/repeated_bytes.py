"""Removal of byte strings that occur more than once in a corpus, by parsing it into phrases.

Every string of ``length`` bytes has a trigger: its piece of 64 bytes with the
smallest rolling hash.  Neighbouring strings mostly share one, and a maximal
stretch that does is a phrase.  The distinct phrases form a dictionary and the
documents are a parse over it.  A phrase that occurs twice is repeated as a whole.
The phrases that share only their trigger with others are compared string by
string: equal strings get equal ranks, which start from hashes of their pieces.
Each text is therefore compared in detail only where a repeat begins or ends.

Equal strings are found by grouping hashed phrases and strings.  There is no suffix
array of the parse and no order of the whole corpus: removal only needs to know which
strings of one length are equal, and a grouping tells that without a global sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.common import RollingHash, other_columns, row_key, sliding_minimum, small_batches, stored

TRIGGER_BYTES = 64
MAX_PHRASE = 512
SEGMENT = 1 << 20
_PHRASES = "key long, start long, stop long, trigger long, phrase long, again boolean"


def parse_phrases(text: bytes, length: int, hashes: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, stop, trigger, phrase, again) of the phrases of a text, segment by segment.

    A phrase holds the strings that start in [start, stop); ``again`` tells that
    its trigger lies in the segment more than once.
    """
    trigger = min(TRIGGER_BYTES, length)
    for offset in range(0, len(text) - length + 1, SEGMENT):
        part = np.frombuffer(text, np.uint8, min(SEGMENT + length - 1, len(text) - offset), offset)
        sums = hashes.sums(part)
        at = np.arange(len(part) - trigger + 1)
        pieces = hashes.spans(sums, at, at + trigger)
        lowest = sliding_minimum(pieces, length - trigger + 1)
        changes = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
        ends = np.append(changes, len(lowest))
        begins = np.append(0, changes)
        long = np.flatnonzero(ends - begins > MAX_PHRASE)
        starts = np.union1d(begins, np.concatenate([[0], *(np.arange(begins[i], ends[i], MAX_PHRASE) for i in long)]))
        starts = starts.astype(np.int64)
        stops = np.append(starts[1:], len(lowest))
        triggers = lowest[starts]
        found, times = np.unique(pieces[np.isin(pieces, triggers)], return_counts=True)
        again = times[np.searchsorted(found, triggers)] > 1
        phrases = hashes.spans(sums, starts, stops + length - 1)
        yield starts + offset, stops + offset, triggers, phrases, again


def rank_strings(texts: list[bytes], length: int, hashes: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all strings of ``length`` bytes in the texts, by doubling the length compared.

    Pieces of a trigger's length are the letters that it starts from.  Returns the
    ranks, text after text, and the number of strings per text.  Equal strings have
    equal ranks.
    """
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    reach = min(TRIGGER_BYTES, length)
    at = np.arange(len(data) - reach + 1)
    ranks = hashes.spans(hashes.sums(data), at, at + reach)
    while reach < length:
        step = min(reach, length - reach)
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        ranks = (ranks[:-step] << np.uint64(32)) | ranks[step:]
        reach += step
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - length + 1, 0)
    whole = np.repeat(ends - sizes - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
    return ranks[whole], counts


@cache
def _hashes() -> RollingHash:
    return RollingHash()


def repeated_runs(phrases: pd.DataFrame, length: int) -> pd.DataFrame:
    """(phrase, start, stop): runs of strings that the given phrases hold more than once."""
    ranks, counts = rank_strings([bytes(text) for text in phrases["text"]], length, _hashes())
    _, inverse, times = np.unique(ranks, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(ranks)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.flatnonzero(times[inverse] > 1)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(owner[at]) > 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return pd.DataFrame(
        {
            "phrase": phrases["phrase"].to_numpy()[owner[at[first]]],
            "run_start": place[at[first]],
            "run_stop": place[at[last]] + 1,
        }
    )


def cut_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the union of the spans, the bytes removed and the number of maximal runs."""
    if not len(starts):
        return text, 0, 0
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    begins, ends = starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
    kept = [text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])]
    return b"".join(kept), int((ends - begins).sum()), len(begins)


def _parse(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _hashes()
        for batch in small_batches(batches):
            keys, columns = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for part in parse_phrases(text, length, hashes):
                    keys.append(np.full(len(part[0]), key))
                    columns.append(part)
            if keys:
                start, stop, trigger, phrase, again = map(np.concatenate, zip(*columns))
                arrays = [np.concatenate(keys), start, stop, trigger.view(np.int64), phrase.view(np.int64), again]
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, arrays)), ["key", "start", "stop", "trigger", "phrase", "again"]
                )

    return docs.select("key", "bytes").where(F.length("bytes") >= length).mapInArrow(run, _PHRASES)


def _slices(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(trigger, phrase, text) of the wanted phrases."""
    lists = wanted.groupBy("key").agg(F.collect_set(F.struct("trigger", "phrase", "start", "stop")).alias("phrases"))
    rows = docs.select("key", "bytes").dropDuplicates(["key"]).join(lists, "key")
    rows = rows.select("bytes", F.explode("phrases").alias("p"))
    text = F.substring(F.col("bytes"), (F.col("p.start") + 1).cast("int"), (F.col("p.stop") - F.col("p.start") + length - 1).cast("int"))
    return rows.select("p.trigger", "p.phrase", text.alias("text"))


def find_repeats(docs: DataFrame, length: int, per_block: int = 1000, most_kinds: int = 20_000) -> DataFrame:
    """(key, start, stop) spans that cover every string of ``length`` bytes occurring more than once.

    ``docs`` has key and bytes.  A trigger with more than ``most_kinds``
    different phrases is too common for one task; its strings are counted by a
    grouping over all of them instead.
    """
    parsed = stored(_parse(docs, length))
    dictionary = parsed.groupBy("trigger", "phrase").agg(
        F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("key", "start")).alias("first")
    )
    triggers = dictionary.groupBy("trigger").agg(
        F.count("*").alias("kinds"), F.sum("copies").alias("total"), F.max("again").alias("again"), F.min("copies").alias("fewest")
    )
    triggers = triggers.where("total > 1 or again").select("trigger", "kinds", "fewest")
    listed = dictionary.drop("again").join(triggers, "trigger")
    found = stored(parsed.drop("again").join(listed, ["trigger", "phrase"]))
    whole = found.where("copies > 1").select("key", "start", (F.col("stop") + length - 1).alias("stop"))

    # Only triggers with a phrase of a single copy leave something to decide.
    wanted = found.where((F.col("fewest") == 1) & (F.col("first") == F.struct("key", "start")))
    open_phrases = found.where("copies = 1").select("key", "start", "phrase")
    few, many = wanted.where(F.col("kinds") <= most_kinds), wanted.where(F.col("kinds") > most_kinds)
    blocks = 1 + wanted.count() // per_block
    runs = (
        _slices(docs, few, length)
        .groupBy(F.pmod(F.hash("trigger"), F.lit(blocks)))
        .applyInPandas(lambda block: repeated_runs(block, length), "phrase long, run_start long, run_stop long")
    )
    if not many.isEmpty():
        runs = runs.union(_counted_runs(_slices(docs, many, length), length))
    partly = open_phrases.join(runs, "phrase").select(
        "key", (F.col("start") + F.col("run_start")).alias("start"), (F.col("start") + F.col("run_stop") + length - 1).alias("stop")
    )
    return whole.union(partly)


def _counted_runs(phrases: DataFrame, length: int) -> DataFrame:
    """The same runs as ``repeated_runs``, one string each, by counting digests across the cluster."""
    places = F.explode(F.sequence(F.lit(0), F.length("text") - length)).alias("run_start")
    strings = phrases.select("phrase", "text", places)
    strings = strings.select("phrase", "run_start", F.md5(F.substring(F.col("text"), F.col("run_start") + 1, F.lit(length))).alias("digest"))
    repeated = strings.groupBy("digest").count().where("count > 1").select("digest")
    found = strings.join(repeated, "digest")
    return found.select("phrase", F.col("run_start").cast("long"), (F.col("run_start") + 1).cast("long").alias("run_stop"))


def remove_repeats(df: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 bytes on the input, not on what is left; matches
    never cross documents, and a null text is empty.  Rows that repeat a text
    count as occurrences of it.  Returns the other columns with kept (binary),
    n_bytes, n_removed and n_spans (maximal removed runs); columns of these names
    are replaced.
    """
    added = T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    kept = other_columns(df, text_col, *added.names)
    names = [field.name for field in kept]
    docs = df.select(
        F.struct(*(f"`{name}`" for name in names)).alias("row"),
        F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b"")).alias("bytes"),
    )
    # Rows that are equal throughout share a key, and get the same spans.
    docs = docs.select(row_key("row", "bytes").alias("key"), "row", "bytes")
    spans = find_repeats(docs, length).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    rows = docs.join(spans, "key", "left").select("row.*", "bytes", "spans.start", "spans.stop")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, starts, stops = (column.to_pylist() for column in batch.columns[-3:])
            cut = [
                (*cut_spans(text, np.array(a or [], np.int64), np.array(b or [], np.int64)), len(text))
                for text, a, b in zip(texts, starts, stops)
            ]
            left, removed, runs, sizes = zip(*cut) if cut else ([], [], [], [])
            arrays = [pa.array(left, pa.binary()), *(pa.array(values, pa.int64()) for values in (sizes, removed, runs))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *arrays], [*names, *added.names])

    return rows.mapInArrow(run, T.StructType([*kept, *added.fields]))
