"""Groups of spelling variants, found through an index of variable-length grams.

Words are taken with a mark at either end.  The dictionary of grams is pruned by
frequency: from each place of a word, the gram is as short as it can be without
being common, and at most half as long as the word.  A word is then looked up by
two of its grams that don't overlap.  One edit affects one of them at most, so a
near word has the other one, at most one place further on.  Of all such pairs of
grams, the one with the shortest lists of words is chosen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.common import small_batches, stored
from loglake.session import checkpointed

LETTERS = re.compile("[a-zÀ-ÿ]+")
COMMON = 20
SHORTEST = 6
SHORTEST_GRAM = 3
FLUSH_WORDS = 300_000


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs; only A-Z are taken to lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in small_batches(batches):
            for text in batch[0].to_pylist():
                counts.update(LETTERS.findall((text or "").encode().lower().decode()))
            if len(counts) > FLUSH_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    partial = texts.select(f"`{text_col}`").mapInArrow(run, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _longest_gram(size: Column) -> Column:
    """Half of a word of ``size`` letters with its two marks."""
    return F.floor(size / 2).cast("int") + 1


def variable_grams(words: DataFrame) -> DataFrame:
    """(word, size, place, stop): from each place of a word, the length at which a gram is no longer common.

    ``stop`` is NULL where all grams up to the longest one are common.
    """
    marked = words.select("word", "size", F.concat(F.lit("^"), "word", F.lit("$")).alias("marked"))
    places = marked.select("*", F.explode(F.sequence(F.lit(0), F.col("size") + 2 - SHORTEST_GRAM)).alias("place"))
    longest = F.least(_longest_gram(F.col("size") + 1), F.col("size") + 2 - F.col("place"))
    grams = places.select("word", "size", "place", F.explode(F.sequence(F.lit(SHORTEST_GRAM), longest)).alias("length"), "marked")
    grams = grams.select("word", "size", "place", "length", F.expr("substring(marked, place + 1, length)").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("words")).where(F.col("words") > COMMON).select("gram", F.lit(True).alias("common"))
    judged = grams.join(common, "gram", "left")
    return judged.groupBy("word", "size", "place").agg(F.min(F.when(F.col("common").isNull(), F.col("length"))).alias("stop"))


def _cut(grams: DataFrame, longest: Column) -> DataFrame:
    """The grams of all words when none is longer than ``longest``; words of different limits don't meet."""
    length = F.least("stop", longest, F.col("size") + 2 - F.col("place"))
    cut = grams.select("word", "size", "place", length.alias("length"), longest.alias("longest"))
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    return cut.select("*", F.substring(marked, F.col("place") + 1, F.col("length")).alias("gram"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all words that one inserted, deleted or replaced letter tells apart."""
    grams = stored(variable_grams(words.select("word", F.length("word").alias("size"))))
    # A near word can be a letter shorter or longer, and then may have another limit.
    size = F.col("size")
    limits = F.array_distinct(F.array(*(_longest_gram(size + more) for more in (-1, 0, 1))))
    index = stored(_cut(grams.withColumn("limit", F.explode(limits)), F.col("limit")))
    lists = index.groupBy("longest", "gram").agg(F.count("*").alias("words"))

    own = index.where(F.col("longest") == _longest_gram(size)).join(lists, ["longest", "gram"])
    found = own.groupBy("word", "size", "longest").agg(F.collect_list(F.struct("place", "length", "gram", "words")).alias("grams"))
    pairs = F.flatten(F.transform("grams", lambda a: F.transform(
        F.filter("grams", lambda b: b["place"] >= a["place"] + a["length"]),
        lambda b: F.struct((a["words"] + b["words"]).alias("words"), F.array(
            F.struct(a["gram"], a["place"]), F.struct(b["gram"], b["place"])).alias("chosen")))))
    looked_up = found.select("word", "size", "longest", F.inline(F.array_min(pairs)["chosen"]))

    others = index.select("longest", "gram", F.col("word").alias("near"), F.col("size").alias("near_size"), F.col("place").alias("near_place"))
    close = (F.abs(size - F.col("near_size")) <= 1) & (F.abs(F.col("place") - F.col("near_place")) <= 1)
    pairs = looked_up.join(others, ["longest", "gram"]).where(close & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select("word", "near").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead to; each step doubles the distance."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots


def group_variants(df: DataFrame, least: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """The usual form of every word that occurs ``least`` times or more and has at least six letters.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, compared with
    A-Z in lower case.  The form of a word is its most frequent near word, the
    first in code-point order among equals, if that is at least ``ratio`` times as
    frequent as the word itself; else it has none.  Returns word, n (occurrences),
    n_near (near words), form, form_n and root (the last form of a form; the word
    itself if it has none).  Null and empty texts have no words.
    """
    if ratio < 2:
        raise ValueError("a form has to be more frequent than its variants")
    words = stored(count_words(df, text_col).where((F.col("n") >= least) & (F.length("word") >= SHORTEST)))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.max("near_n").alias("most"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = F.col("most") >= ratio * F.col("n")
    rows = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best")["near"]).alias("form"),
            F.when(usual, F.col("most")).alias("form_n"),
        )
    )
    roots = _last_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
