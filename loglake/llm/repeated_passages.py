"""Removal of passages that an earlier document already has, located by phrase automata.

Every run of ``window`` words holds an anchor: its phrase of a few words with the
smallest hash.  Counting anchors over the corpus confirms which phrases recur in
different documents.  Automata of the recurring phrases, one per shard of
documents, then stream through all of their texts and locate every occurrence.
Only the windows around these places can recur; they are compared by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.common import (
    RollingHash,
    binary_lists,
    other_columns,
    row_key,
    run_hashes,
    sliding_minimum,
    small_batches,
    split_words,
    stored,
)

PHRASE_WORDS = 6
SHARD_ROWS = 1000


def anchors(hashes: np.ndarray, window: int) -> list[int]:
    """Where the anchors of all windows start."""
    phrases = run_hashes(hashes, PHRASE_WORDS)
    width = window - PHRASE_WORDS + 1
    lowest = sliding_minimum(phrases, width)
    changes = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
    return [at + int(phrases[at : at + width].argmin()) for at in changes.tolist()]


def build_automaton(phrases: set[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", 1)
    automaton.make_automaton()
    return automaton


def candidate_windows(words: list[bytes], automaton: ahocorasick.Automaton, window: int) -> np.ndarray:
    """Starts of the windows that hold one of the automaton's phrases."""
    line = f" {b' '.join(words).decode()} "
    ends = np.array([end for end, _ in automaton.iter(line)], np.int64)
    sizes = np.fromiter((len(word.decode()) + 1 for word in words), np.int64, len(words))
    last = np.searchsorted(np.cumsum(sizes), ends)  # the word that a match ends with
    count = len(words) - window + 1
    marks = np.zeros(count + 1, np.int64)
    np.add.at(marks, np.clip(last - window + 1, 0, count), 1)
    np.add.at(marks, np.clip(last - PHRASE_WORDS + 2, 0, count), -1)
    return np.flatnonzero(np.cumsum(marks[:-1]))


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash()
        for batch in small_batches(batches):
            keys, prints, phrases = [], [], []
            for key, text_print, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = split_words(text)
                if len(words) < window:
                    continue
                found = {
                    b" ".join(words[at : at + PHRASE_WORDS]).decode()
                    for at in anchors(hashes.words(text.encode()), window)
                }
                keys += [key] * len(found)
                prints += [text_print] * len(found)
                phrases += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(prints, pa.int64()), pa.array(phrases, pa.string())],
                ["key", "print", "phrase"],
            )

    rows = docs.select("key", F.xxhash64("text").alias("print"), "text")
    return rows.mapInArrow(run, "key long, print long, phrase string")


def _windows(located: DataFrame, window: int) -> DataFrame:
    """(key, doc_id, starts, prints) of the candidate windows of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash()
        for shard in small_batches(batches, SHARD_ROWS):
            keys, ids, texts, phrases = shard.columns
            automaton = build_automaton(set(phrases.flatten().to_pylist()))
            starts, prints = [], []
            for text in texts.to_pylist():
                words = split_words(text)
                at = candidate_windows(words, automaton, window)
                starts.append(at.astype("<i4").tobytes())
                prints.append(run_hashes(hashes.words(text.encode()), window)[at].tobytes())
            lists = [binary_lists(starts, "<i4", pa.int32()), binary_lists(prints, "<i8", pa.int64())]
            yield pa.RecordBatch.from_arrays([keys, ids, *lists], ["key", "doc_id", "starts", "prints"])

    schema = "key long, doc_id long, starts array<int>, prints array<long>"
    return located.select("key", "doc_id", "text", "phrases").mapInArrow(run, schema)


def find_later_windows(docs: DataFrame, compared: DataFrame, window: int) -> DataFrame:
    """(key, starts): windows of a compared document that also start in one with a smaller doc_id.

    ``docs`` has key, doc_id and text; ``compared`` has the keys of one document
    per different text.
    """
    phrases = stored(_phrases(docs, window))
    recurring = phrases.groupBy("phrase").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b")
    listed = phrases.join(recurring.select("phrase"), "phrase").groupBy("key").agg(F.collect_set("phrase").alias("phrases"))
    listed = listed.join(compared, "key", "left_semi")
    windows = stored(_windows(docs.join(listed, "key"), window))
    rows = windows.select("key", "doc_id", F.explode(F.arrays_zip("starts", "prints")).alias("w"))
    rows = rows.select("key", "doc_id", "w.starts", "w.prints")
    owners = rows.groupBy("prints").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    later = rows.join(owners, "prints").where("doc_id > owner")
    return later.groupBy("key").agg(F.collect_set("starts").alias("starts"))


def remove_later_passages(df: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove words covered by a run of ``window`` words that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space, unchanged.
    Windows are judged on the input, not on what is left.  Documents that repeat
    an id don't count as earlier or later than each other; a row without an id
    keeps its text and takes none away; a null text has no words.  Returns the
    other columns with kept (the words left, joined by one space), n_words and
    n_removed; columns of these names are replaced.
    """
    added = T.StructType().add("kept", "string").add("n_words", "long").add("n_removed", "long")
    kept = other_columns(df, text_col, *added.names)
    names = [field.name for field in kept]
    docs = df.select(
        F.struct(*(f"`{name}`" for name in names)).alias("row"),
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.col(f"`{text_col}`").alias("text"),
    )
    docs = docs.withColumn("key", row_key("doc_id", "text"))

    # Of equal texts only the first is compared; the others lie wholly in it.
    known = docs.where("doc_id is not null and text is not null")
    firsts = known.groupBy(F.md5("text").alias("digest")).agg(F.min("doc_id").alias("doc_id"), F.min_by("key", "doc_id").alias("key"))
    found = find_later_windows(known, firsts.select("key"), window)
    marks = firsts.select("key", F.lit(True).alias("first")).join(found, "key", "left")
    rows = docs.join(marks, "key", "left")
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    rows = rows.select("row.*", F.col("text").alias("_text"), copy.alias("_copy"), F.col("starts").alias("_starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, removed, sizes = [], [], []
            for text, copied, starts in zip(*(column.to_pylist() for column in batch.columns[-3:])):
                words = split_words(text)
                left = [] if copied and len(words) >= window else words
                if starts and not copied:
                    marks = np.zeros(len(words) + 1, np.int64)
                    marks[starts] += 1
                    np.add.at(marks, np.array(starts) + window, -1)
                    left = [words[at] for at in np.flatnonzero(np.cumsum(marks[:-1]) == 0).tolist()]
                texts.append(b" ".join(left).decode())
                removed.append(len(words) - len(left))
                sizes.append(len(words))
            arrays = [pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *arrays], [*names, *added.names])

    return rows.mapInArrow(run, T.StructType([*kept, *added.fields]))
