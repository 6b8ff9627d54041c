"""Toxicity of texts by a weighted grammar of finite-state transducers.

A lexer writes a clause as one symbol per word: insult, threat, target, negation,
reported speech or other, in English, German, French and Spanish alike.  Small
transducers rewrite an insult that is denied, quoted or aimed at somebody, and a
threat that has a target; composed into one, they read each clause once.  The
score weighs the symbols that come out, so a hostile word counts by what its
clause does with it.

Hostile words beyond the built-in ones are learned from labelled texts, as whole
words or stems, and so are the weights.  Some of them only betray a text that
keeps using them: such a doubtful word counts as an insult near another one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.common import Memo, map_batches, other_columns, small_batches

# Words by the symbol that the lexer gives them: one line each for English, German, French and Spanish.
WORDS = {
    # insults
    "i": """
        idiot idiots moron morons loser losers scum trash clown worthless pathetic disgusting stupid dumb vermin filth
        idioten trottel dummkopf abschaum versager wertlos erbärmlich widerlich dumm ungeziefer
        idiote idiotes imbécile imbéciles crétin crétins minable pathétique dégoûtant vermine salaud
        idiota idiotas imbécil imbéciles estúpido estúpida escoria patético patética asqueroso asquerosa
    """,
    # threats
    "h": """
        kill hurt destroy shoot stab strangle punch beat burn hang
        töten töte umbringen verletzen erschießen erstechen erwürgen verprügeln verbrennen aufhängen
        tuer tuerai blesser détruire abattre poignarder étrangler frapper brûler pendre
        matar mataré herir destruir disparar apuñalar estrangular golpear quemar colgar
    """,
    # targets
    "t": """
        you your yourself he she him her they them their people
        du dein deine ihr euer eure er ihn ihm sie ihnen leute
        tu toi ton ta tes vous votre vos il elle ils elles leur gens
        tú tu tus ti usted ustedes vosotros él ella ellos ellas gente
    """,
    # targets that may stand before the threat
    "p": """
        dich dir euch
        te t'es
        te os
    """,
    # negation
    "n": """
        not no never isn't aren't wasn't don't doesn't didn't nobody hardly
        nicht kein keine keinen keiner nie niemals niemand kaum
        pas jamais aucun aucune personne guère
        nunca jamás ningún ninguna nadie tampoco apenas
    """,
    # reported speech
    "r": """
        said says wrote writes called quoted claims claimed reported reportedly allegedly
        sagte sagt schrieb schreibt nannte zitierte behauptet behauptete berichtete angeblich
        dit disait écrit écrivait appelait citait prétend prétendait rapportait prétendument
        dijo dice escribió escribe llamó citó afirma afirmó informó supuestamente
    """,
}
# Symbols of the grammar's output, with the weights that labelled texts then correct.
WEIGHTS = {"i": 3.0, "a": 3.5, "d": 0.5, "q": 0.5, "h": 0.5, "A": 2.0}
BIAS = -2.5
SYMBOLS = "ihtpnroadqA"
STEMS = (4, 5)
NEARBY = 100  # symbols between doubtful words that support each other
TERMS_PER_TEXT = 2000  # a generous average, for the number of terms that chance could favour
_MARKS = ".,;:!?\"'()[]{}<>*_-…«»“”„‘’¡¿"
_STOPS = (".", "!", "?", ";", ":")

Transducer = dict[tuple, tuple]


def scope(openers: str, words: int | None, changes: dict[str, str]) -> Transducer:
    """Rewrite symbols that follow one of the openers within some words, or anywhere in the clause."""
    table: Transducer = {}
    for left in range((words or 1) + 1):
        for symbol in SYMBOLS:
            after = (words or 1) if symbol in openers else left if words is None else max(left - 1, 0)
            table[left, symbol] = after, changes.get(symbol, symbol) if left else symbol
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``; state 0 starts."""
    numbers, table, waiting = {(0, 0): 0}, {}, [(0, 0)]
    while waiting:
        state = waiting.pop()
        for symbol in SYMBOLS:
            one, passed = first[state[0], symbol]
            other, written = second[state[1], passed]
            if (one, other) not in numbers:
                numbers[one, other] = len(numbers)
                waiting.append((one, other))
            table[numbers[state], symbol] = numbers[one, other], written
    return table


def build_grammar() -> Transducer:
    denied = scope("n", 3, {"i": "d", "h": "o"})
    quoted = scope("r", None, {"i": "q", "h": "o"})
    pursued = scope("p", 4, {"h": "A"})
    threatened = scope("h", 3, {"t": "A", "p": "A"})
    aimed = scope("tpA", None, {"i": "a"})
    return reduce(compose, [denied, quoted, pursued, threatened, aimed])


def terms(word: str) -> list[str]:
    """The word as a whole, marked by an equals sign, and its stems."""
    return ["=" + word, *(word[:size] for size in STEMS if len(word) >= size)]


class Lexer:
    """Writes a text as one symbol per word, with a bar after each clause."""

    def __init__(self, hostile: frozenset[str], doubtful: frozenset[str]):
        self.known = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.hostile = hostile
        self.doubtful = doubtful
        self.memo = Memo(self._symbol)

    def _symbol(self, token: str) -> str:
        word = token.strip(_MARKS).replace("’", "'")
        symbol = self.known.get(word)
        if symbol is None:
            listed = terms(word)
            symbol = "o" if self.doubtful.isdisjoint(listed) else "?"
            symbol = symbol if self.hostile.isdisjoint(listed) else "i"
        return symbol + "|" if token.endswith(_STOPS) else symbol

    def __call__(self, text: str) -> str:
        return settle_doubts("".join(map(self.memo.__getitem__, text.lower().split())))


def settle_doubts(line: str) -> str:
    """Doubtful words become insults where one or another doubtful word is near, else ordinary words."""
    if "?" not in line:
        return line
    places = [match.start() for match in re.finditer("[?i]", line)]
    near = [False, *(after - before <= NEARBY for before, after in pairwise(places)), False]
    settled = {place: "i" if any(near[at : at + 2]) else "o" for at, place in enumerate(places) if line[place] == "?"}
    return "".join(settled.get(place, symbol) for place, symbol in enumerate(line))


def count_symbols(line: str, grammar: Transducer) -> list[int]:
    """How often each weighted symbol comes out of the grammar, over all clauses."""
    counts: Counter[str] = Counter()
    if "i" in line or "h" in line:
        for clause in line.split("|"):
            if "i" in clause or "h" in clause:
                state = 0
                for symbol in clause:
                    state, written = grammar[state, symbol]
                    counts[written] += 1
    return [counts[symbol] for symbol in WEIGHTS]


@dataclass(frozen=True)
class Model:
    hostile: frozenset[str]
    doubtful: frozenset[str]
    weights: tuple[float, ...]
    bias: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log1p(counts) @ np.array(self.weights) + self.bias, -30, 30)))


def _count(
    df: DataFrame, hostile: frozenset[str], doubtful: frozenset[str], kept: list[T.StructField], text_col: str, into: str
) -> DataFrame:
    """The kept columns with the symbol counts of each text in the column ``into``."""
    names = [field.name for field in kept]

    def convert():
        lexer, grammar = Lexer(hostile, doubtful), build_grammar()

        def function(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = [count_symbols(lexer(text or ""), grammar) for text in batch.column(len(names)).to_pylist()]
            columns = [batch.column(at) for at in range(len(names))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.list_(pa.int64()))], [*names, into])

        return function

    schema = T.StructType([*kept, T.StructField(into, T.ArrayType(T.LongType()))])
    return map_batches(df.select(*(f"`{name}`" for name in [*names, text_col])), convert, schema)


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """Drop texts that share the smallest hash of a word triple with another, under four hash functions.

    Copies of one toxic text would otherwise make all of its words look hostile.
    """

    def smallest(text: str | None) -> list[int]:
        words = (text or "").lower().split()
        triples = [" ".join(words[at : at + 3]) for at in range(max(len(words) - 2, 1))]
        return [min(xxhash.xxh3_64_intdigest(triple, seed) for triple in triples) >> 1 for seed in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            marks = zip(*(smallest(text) for text in batch.column(0).to_pylist()))
            arrays = [pa.array(mark, pa.int64()) for mark in marks] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], ["text", "toxic", "m0", "m1", "m2", "m3"])

    marked = sample.select("text", "toxic").mapInArrow(
        run, "text string, toxic int, m0 long, m1 long, m2 long, m3 long"
    )
    for mark in ["m0", "m1", "m2", "m3"]:
        marked = marked.dropDuplicates([mark])
    return marked.select("text", "toxic")


def learn_hostile_terms(sample: DataFrame, doubt: float = 3.0) -> tuple[frozenset[str], frozenset[str]]:
    """Words and stems that occur in toxic texts far more often than chance allows, and doubtful ones.

    Doubtful are those that tell a toxic text only where it uses them more than once.
    The chance bound is taken over all terms tested; ``doubt`` is the margin left.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, labels, repeated = [], [], []
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                uses: Counter[str] = Counter()
                for word, times in Counter(token.strip(_MARKS) for token in (text or "").lower().split()).items():
                    if word:
                        uses.update(dict.fromkeys(terms(word), times))
                found += uses
                labels += [toxic] * len(uses)
                repeated += [times > 1 for times in uses.values()]
            arrays = [pa.array(found, pa.string()), pa.array(labels, pa.int64()), pa.array(repeated, pa.bool_())]
            yield pa.RecordBatch.from_arrays(arrays, ["term", "toxic", "repeated"])

    totals = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")).first()
    if not totals["toxic"] or totals["toxic"] == totals["rows"]:
        return frozenset(), frozenset()
    rate = totals["toxic"] / totals["rows"]
    tested = math.log(TERMS_PER_TEXT * totals["rows"])

    def telling(toxic: Column, rows: Column, least_share: float) -> Column:
        share, clean = toxic / rows, rows - toxic
        evidence = toxic * F.log(share / rate) + F.when(clean > 0, clean * F.log((1 - share) / (1 - rate))).otherwise(0)
        return F.coalesce((toxic > 0) & (share > least_share) & (evidence > tested + doubt), F.lit(False))

    counts = sample.mapInArrow(run, "term string, toxic long, repeated boolean").groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.count("*").alias("rows"),
        F.sum(F.col("toxic") * F.col("repeated").cast("long")).alias("toxic_repeated"),
        F.count_if("repeated").alias("rows_repeated"),
    )
    certain = telling(F.col("toxic"), F.col("rows"), 0.9)
    likely = telling(F.col("toxic_repeated"), F.nullif("rows_repeated", F.lit(0)), 0.8)
    found = counts.select("term", certain.alias("certain"), likely.alias("likely")).where("certain or likely").collect()
    hostile = frozenset(row["term"] for row in found if row["certain"])
    return hostile, frozenset(row["term"] for row in found) - hostile


def fit_weights(counts: np.ndarray, toxic: np.ndarray, toxic_share: float, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression that starts from, and is drawn to, the grammar's own weights."""
    start = np.array([*WEIGHTS.values(), BIAS])
    rows = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    # Both classes count as they do among all labelled rows, not as often as they were sampled.
    sampled = toxic.mean() if len(toxic) else 0.5
    importance = np.where(toxic == 1, toxic_share / max(sampled, 1e-9), (1 - toxic_share) / max(1 - sampled, 1e-9))
    weights = start.copy()
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (importance * (chance - toxic)) + (weights - start)
        curve = (rows * (importance * chance * (1 - chance))[:, None]).T @ rows + np.eye(len(start))
        weights = weights - np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 5000) -> Model:
    """Learn hostile terms and weights from texts (doc_id, text) and their labels (doc_id, toxic: 1 or 0).

    At most ``per_label`` documents of each label are used, those with the
    smallest hashes of their ids.  Rows without an id or label take no part;
    without any labelled document the built-in words and weights stand.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    parts = [rows.where(F.col("toxic") == label).orderBy(*order).limit(per_label) for label in (0, 1)]
    # The sample's size is bound by the limits, so the texts need not be moved to find it.
    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id")
    sample = _without_near_copies(sample).repartition(16).persist()
    try:
        hostile, doubtful = learn_hostile_terms(sample)
        kept = [T.StructField("toxic", T.IntegerType())]
        found = _count(sample, hostile, doubtful, kept, "text", "counts").collect()
    finally:
        sample.unpersist()
    if not found:
        return Model(hostile, doubtful, tuple(WEIGHTS.values()), BIAS)
    counts, toxic = np.array([row["counts"] for row in found]), np.array([row["toxic"] for row in found])
    weights, bias = fit_weights(counts, toxic, sizes.get(1, 0) / sum(sizes.values()))
    return Model(hostile, doubtful, tuple(weights.tolist()), bias)


def score(df: DataFrame, model: Model, text_col: str = "text", score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """Add the probability that each text is toxic.

    Whole texts are read; a null or empty one has no hostile clause.  Other
    columns stay, the text only with ``keep_text``; one named ``score_col`` is
    replaced.
    """
    kept = other_columns(df, score_col, *([] if keep_text else [text_col]))
    counted = _count(df, model.hostile, model.doubtful, kept, text_col, score_col)
    total = F.lit(model.bias)
    for at, weight in enumerate(model.weights):
        total = total + F.log1p(F.col(f"`{score_col}`")[at]) * weight
    return counted.withColumn(score_col, 1 / (1 + F.exp(-total)))
