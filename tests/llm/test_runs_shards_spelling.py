"""Periodic runs, shards and spelling variants against plain versions on small rows (all texts are made up for the test)."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loglake.llm import periodic_runs, sharding, spelling

DOCS = "doc_id long, text string, Shard string, row string"


def all_runs(words):
    """Every maximal stretch of four periods or more, by definition."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - at >= max(6, 4 * period):
                found.setdefault((at, stop + period - at), period)
            at = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def kept_words(words, runs):
    covered = {at for start, period, length in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in covered)


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "ab " * 5000, "é b " * 9 + "é", "a\x00b c　d " * 6]
    for _ in range(300):
        words = []
        while len(words) < rng.choice([10, 60, 400]):
            block = [rng.choice("abc" if rng.random() < 0.7 else "defghijklm") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40]))]
            words += (block * rng.choice([1, 1, 3, 4, 5, 9]))[rng.randrange(len(block)):]
        texts.append(" ".join(words))
    whole = [str(at) for at in range(700)]
    texts.append(" ".join(whole * 5 + whole[:13]))
    return texts


def test_runs_match_their_definition(spark, repetitive):
    rows = [(at, text, "x", str(at)) for at, text in enumerate(repetitive)] + [(6, repetitive[6], "y", "6"), (None, "a " * 6, None, None)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS).repartition(3))
    assert found.columns == ["doc_id", "Shard", "row", "runs", "kept"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        words = (repetitive[row["doc_id"]] if row["doc_id"] is not None else "a " * 6) or ""
        words = [word.decode() for word in words.encode().split()]
        runs = all_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == runs, row["doc_id"]
        assert row["kept"] == kept_words(words, runs)


def test_no_rows_give_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    assert periodic_runs.collapse_runs(empty).count() == 0
    assert spelling.group_variants(empty).count() == 0
    assert sharding.write_shards(empty, f"{tmp_path}/shards", 3).count() == 0


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(at, f"text {at % 50} " * (at % 7), "x", str(at)) for at in range(3000)]
    rows += [(None, None, None, None)] * 3 + [(7, "same", "x", "7")] * 1000
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    docs.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    placed = sharding.number_slots(sharding.write_shards(docs, f"{tmp_path}/shards", 4, seed=1, bucket_bytes=4000)).collect()
    assert Counter((r["doc_id"], r["text"], r["row"]) for r in placed) == Counter((r[0], r[1], r[3]) for r in rows)
    slots, of_id = defaultdict(list), {}
    for r in placed:
        slots[r["shard"]].append((r["slot"], r["doc_id"] or 0))
        assert of_id.setdefault(r["doc_id"], r["shard"]) == r["shard"] and r["grown_shard"] in (r["shard"], 4)
    assert sorted(slots) == [0, 1, 2, 3]
    for entries in slots.values():
        entries.sort()
        assert [slot for slot, _ in entries] == list(range(len(entries)))
        ids = [doc_id for _, doc_id in entries if doc_id != 7]
        rises = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
        assert 0.4 < rises < 0.6
    grown = {r["doc_id"]: r["shard"] for r in sharding.write_shards(docs, f"{tmp_path}/grown", 5, seed=1).collect()}
    assert all(grown[r["doc_id"]] == r["grown_shard"] for r in placed)


def variants(texts, least, ratio):
    counts = Counter(run for text in texts for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {word: n for word, n in counts.items() if n >= least and len(word) >= 6}
    near = defaultdict(set)
    for word in words:
        for at in range(len(word)):
            near[word[:at] + "?" + word[at + 1 :]].add(word)
            near[word[:at] + word[at + 1 :]].add(word)
        near[word].add(word)
    neighbours = defaultdict(set)
    for key, group in near.items():
        for one in group:
            neighbours[one] |= {other for other in group if other != one and ("?" in key or len(one) != len(other))}
    form = {}
    for word, n in words.items():
        best = min(neighbours[word], key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= ratio * n else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {word: (n, len(neighbours[word]), form[word], words.get(form[word]), root(word)) for word, n in words.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(11)
    roots = ["".join(rng.choice(["an", "be", "ti", "on", "é", "r", "s"]) for _ in range(rng.choice([4, 5, 7, 12]))) for _ in range(60)]
    texts = [None, "", "x", "Éclair éclair ÉCLAIR", "a×b÷cdef " * 6]
    for word in roots:
        for _ in range(6):
            at = rng.randrange(len(word))
            changed = rng.choice([word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "w" + word[at + 1 :]])
            texts.append((changed + "-") * rng.choice([1, 5, 6, 30]))
        texts.append((word + " 1 ") * rng.choice([5, 40, 200, 1000]))
    rows = [(at, text, "x", "y") for at, text in enumerate(texts)]
    found = spelling.group_variants(spark.createDataFrame(rows, DOCS)).collect()
    want = variants(texts, 5, 5)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == want
    assert len(found) == len(want) and sum(row[2] is not None for row in want.values()) > 20
