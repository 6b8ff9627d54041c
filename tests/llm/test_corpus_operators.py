"""Operators on texts and vectors against brute-force versions on small rows (all texts are made up for the test)."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from loglake.llm import (
    bpe,
    cap_filters,
    inner_product,
    license_texts,
    licenses,
    packing,
    parity_join,
    repeated_bytes,
    repeated_passages,
    toxicity,
    warc,
)
from loglake.operators.components import connected_components
from loglake.session import run_dir

DOCS = "doc_id long, text string, Key string, row string"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def roots(size: int, links: list[tuple[int, int]]) -> list[int]:
    labels = list(range(size))
    for _ in range(size):
        for a, b in links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["ba", "Co", "du", "fe", "gi", "häu", "jo", "日本", "x1", "li,"] + [f"w{i}" for i in range(90)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 30, 90, 200]))) for _ in range(25)]
    passage = " ".join(rng.choice(words) for _ in range(80))
    near = prose[3].split() + ["end"] * 3
    shared = [f"{prose[i]} {passage}\n{prose[i + 1]}" for i in (4, 9, 14)]
    odd = [None, "", "  \t\n ", "one", "ONE", "a b c d", "aaaa " * 150, "z" * 900, " 's \n  two   spaces \r\n", "�\x00 end "]
    return prose + [prose[3], prose[3], " ".join(near), passage] + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(at * 3 + 1, text, "k", "r") for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_components_of_chains_and_self_links(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 60), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40, 60: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_token_ids_equal_those_of_a_plain_encoder(docs, texts):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {row["doc_id"]: row for row in bpe.decode(bpe.encode(docs, path), path).collect()}
    for at, text in enumerate(texts):
        row = rows[at * 3 + 1]
        assert row["ids"] == plain.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()


def test_packing_keeps_all_tokens_without_gaps(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    placed = packing.pack(packing.tokenize(docs, path, capacity=128), capacity=128).collect()
    tokenizer = Tokenizer.from_file(path)
    total = 0
    for at, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((row for row in placed if row["doc_id"] == at * 3 + 1), key=lambda row: row["piece"])
        assert np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4").tolist() == expected
        assert [row["start"] for row in pieces] == np.cumsum([0, *(row["length"] for row in pieces)])[:-1].tolist()
        assert all(row["length"] == 128 for row in pieces[1:])
        total += len(expected)
    sequences: dict[int, list] = {}
    for row in placed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for slots in sequences.values():
        ends = np.cumsum([length for _, length in sorted(slots)])
        assert [offset for offset, _ in sorted(slots)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= -(-total // 128) + 2


def test_best_fit_plan_places_every_rank_once():
    counts = {1: 1000, 3: 7, 50: 40, 64: 9, 99: 3, 100: 5}
    plan = packing.plan_best_fit(counts, 100)
    assert {length: sum(end - first for size, first, end, _, _ in plan if size == length) for length in counts} == counts
    assert packing.plan_best_fit({}, 100) == []


def test_repeated_bytes_match_brute_force(docs, texts):
    length, raw = 60, [(text or "").encode() for text in texts]
    seen: dict[bytes, int] = {}
    for text in raw:
        for at in range(len(text) - length + 1):
            seen[text[at : at + length]] = seen.get(text[at : at + length], 0) + 1
    rows = {row["doc_id"]: row for row in repeated_bytes.remove_repeats(docs, length).collect()}
    for number, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = True
        row = rows[number * 3 + 1]
        assert bytes(row["kept"]) == bytes(value for value, cut in zip(text, gone) if not cut)
        assert (row["n_bytes"], row["n_removed"], row["Key"]) == (len(text), gone.sum(), "k")
        assert row["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_common_triggers_are_counted_across_the_cluster(spark, docs):
    keyed = docs.selectExpr("doc_id as key", "cast(coalesce(text, '') as binary) as bytes")

    def covered(spans):
        return {(row["key"], at) for row in spans.collect() for at in range(row["start"], row["stop"])}

    assert covered(repeated_bytes.find_repeats(keyed, 60, most_kinds=0)) == covered(repeated_bytes.find_repeats(keyed, 60))


def test_later_passages_match_brute_force(docs, texts):
    window, owner = 20, {}
    words = [(text or "").encode().split() for text in texts]
    for number, listed in enumerate(words):
        for at in range(len(listed) - window + 1):
            owner.setdefault(tuple(listed[at : at + window]), number)
    rows = {row["doc_id"]: row for row in repeated_passages.remove_later_passages(docs, window).collect()}
    for number, listed in enumerate(words):
        gone = np.zeros(len(listed), bool)
        for at in range(len(listed) - window + 1):
            if owner[tuple(listed[at : at + window])] < number:
                gone[at : at + window] = True
        row = rows[number * 3 + 1]
        assert row["kept"].encode() == b" ".join(word for word, cut in zip(listed, gone) if not cut)
        assert (row["n_words"], row["n_removed"]) == (len(listed), gone.sum())


def test_similar_documents_match_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))} if words else set())
    links = [
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = roots(len(sets), links)
    assert links
    for row in parity_join.join_similar(docs).collect():
        number = row["doc_id"] // 3
        assert (row["n_shingles"], row["component_id"]) == (len(sets[number]), expected[number] * 3 + 1)


def test_parity_bits_discard_only_sets_that_are_too_different():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 100, 1000):
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for kept, added in ((size, 0), (size, size // 5), (size - size // 5, 0), (size // 2, 3), (0, 3 * size)):
            other = np.unique(np.append(one[:kept], rng.integers(0, 2**63, added, dtype=np.uint64)))
            if not len(other):
                continue
            pair = parity_join.Sketches(np.array([len(one), len(other)]), [parity_join.parity_bits(part) for part in (one, other)])
            similar = 100 * len(np.intersect1d(one, other)) >= 75 * len(np.union1d(one, other))
            possible = pair.may_be_similar(np.array([0]), np.array([1]), 75)[0]
            assert possible or not similar
            assert similar or not possible or size < 100


@pytest.mark.parametrize("exact", [False, True])
def test_families_of_edited_copies_match_brute_force(spark, monkeypatch, exact):
    """Most copies are too different from their original and from each other, and some copies have copies."""
    monkeypatch.setattr(parity_join, "CELL_ROWS", 7)
    rng = np.random.default_rng(8)
    texts = [[f"word{at}" for at in range(150)]]
    for turn in range(120):
        edited = list(texts[0] if turn < 90 else texts[int(rng.integers(len(texts)))])
        for at in rng.choice(150, int(rng.integers(4, 12)) if turn < 90 else 3, replace=False):
            edited[at] = f"edit{turn}"
        texts.append(edited)
    sets = [{tuple(words[at : at + 5]) for at in range(146)} for words in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    rows = [(at, " ".join(words)) for at, words in enumerate(texts)]
    found = parity_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), exact=exact).collect()
    expected = roots(len(sets), links)
    assert 20 < len(set(expected)) < 110
    assert {row["doc_id"]: row["component_id"] for row in found} == dict(enumerate(expected))


def test_edited_copies_link_through_their_original(spark):
    rng = np.random.default_rng(6)
    original = [f"word{at}" for at in range(200)]
    texts = [" ".join(original)]
    for turn in range(40):
        edited = list(original)
        for at in rng.choice(200, 5, replace=False):
            edited[at] = f"edit{turn}"
        texts.append(" ".join(edited))
    rows = parity_join.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["component_id"] for row in rows} == {0}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    vectors = [*base, *(base[:20] + 0.15 * rng.standard_normal((20, 16))), *base[:3], 2 * base[4]]
    rows = [(at, [float(x) for x in vector], "extra") for at, vector in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [], [1.0, 2.0]]
    rows += [(1000 + at, vector, "odd") for at, vector in enumerate(odd)] + [(None, rows[0][1], "no id")]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    expected = roots(len(vectors), list(zip(*(side.tolist() for side in np.nonzero(close)))))
    found = cap_filters.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string"))
    assert close.any() and found.count() == len(rows)
    for row in found.where("vec_id is not null").collect():
        at = row["vec_id"]
        wanted = (close[at].sum(), expected[at]) if at < 1000 else (0, at)
        assert (row["n_links"], row["component_id"], row["kept"]) == (*wanted, wanted[1] == at)


def test_hardly_any_pair_is_missed_whatever_the_cosine_and_size(spark):
    rng = np.random.default_rng(7)
    ones, others = np.linalg.qr(rng.standard_normal((2000, 128, 2)))[0].transpose(2, 0, 1)
    vectors = np.concatenate([ones, 0.51 * ones + np.sqrt(1 - 0.51**2) * others])
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {row["vec_id"]: row["component_id"] for row in cap_filters.link_near_vectors(frame, cosine=0.5).collect()}
    assert found == {at: at % 2000 for at in range(4000)}
    for rows in (1000, 10**7):
        missed = cap_filters.missed_by_one_code(rows, 64, 0.95)
        assert missed ** cap_filters.count_codes(rows, 64, 0.95) <= cap_filters.MISSED


def test_crowded_filters_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(cap_filters, "CELL_ROWS", 10)
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(8)
    rows = [(at, (centre + 0.02 * rng.standard_normal(8)).tolist()) for at in range(45)]
    found = cap_filters.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(row["n_links"], row["component_id"]) for row in found} == {(44, 0)}


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    matrix = np.round(rng.standard_normal((70, 5)), 1)
    rows = [(at, vector.tolist()) for at, vector in enumerate(matrix)] + [(200, None), (300, [float("nan")] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = inner_product.top_inner_products(vectors, vectors.where("vec_id % 10 = 0"), 4, block_rows=20, query_rows=3)
    whole = np.floor(1024 * matrix).astype(int)
    expected = set()
    for query in range(0, 70, 10):
        scores = whole @ whole[query]
        best = sorted((-scores[at], at) for at in range(70) if at != query)[:4]
        expected |= {(query, rank, at, -score) for rank, (score, at) in enumerate(best, 1)}
    assert {tuple(row) for row in found.collect()} == expected
    assert inner_product.top_inner_products(vectors.limit(0), vectors, 4).count() == 0


def test_products_of_large_components_are_exact_or_refused(spark):
    rows = [(1, [1_000_000.5, -3.0]), (2, [999_999.0, 1_000_000.0]), (3, [1.0, 1e9])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = inner_product.top_inner_products(vectors.where("vec_id < 3"), vectors.where("vec_id = 1"), 4).collect()
    assert [row["score"] for row in found] == [1_024_000_512 * 1_023_998_976 - 3072 * 1_024_000_000]
    with pytest.raises(Exception, match="components too large"):
        inner_product.top_inner_products(vectors, vectors, 4).collect()


def test_archives_return_every_page(spark):
    pages = [(3, "http://a/1", "<p>ä</p>"), (1, None, "<p>ä</p>"), (2, "http://a/3", None), (9, "u", ""), (5, "u", "x" * 200_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = run_dir(spark, "warc-test")
    warc.write_archives(frame.coalesce(1), path, file_bytes=300)
    assert spark.read.format("binaryFile").load(path).select("volume").distinct().count() > 1
    rows = {row["page_id"]: row for row in warc.read_archives(spark, path).collect()}
    assert {key: row["refers_to"] for key, row in rows.items()} == {1: None, 2: None, 3: 1, 5: None, 9: 2}
    for page_id, url, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row["url"], row["payload_bytes"], row["intact"]) == (url, len(payload), True)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload"] is None if row["refers_to"] else bytes(row["payload"]) == payload


def test_only_large_repeated_pages_are_revisits(spark):
    pages = [(4, "u", "long page"), (2, "u", "long page"), (2, "u", "long page"), (None, "u", "long page"), (5, "u", "ab"), (6, "u", "ab")]
    path = run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, min_revisit_bytes=3)
    found = [(row["page_id"] or 0, row["refers_to"]) for row in warc.read_archives(spark, path).collect()]
    assert sorted(found, key=str) == [(0, None), (2, None), (2, None), (4, 2), (5, None), (6, None)]
    empty = run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_members_end_in_zero_and_damage_is_found():
    record = warc.build_record(1, "u", b"text", None, "2026-01-01T00:00:00Z")
    large = warc.compress_member(b"a" * (1 << 24))
    assert large[-1] == 0 and b"".join(warc.read_members(iter([large]))) == b"a" * (1 << 24)
    assert warc.parse_record(record)["intact"]
    assert not warc.parse_record(record.replace(b"text\r\n", b"tent\r\n"))["intact"]


def test_licenses_are_found_in_any_usual_spelling(spark):
    texts = [
        "Copyright (c) 2020 Somebody\n\n" + licenses.known_texts()[1][1].upper().replace("SUBLICENSE", "sub-licence"),
        "prose\nReleased under the MIT Licence!\nLicensed under the GNU General Public License v3\nmore",
        "licensed under no terms",
        "",
        None,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row["doc_id"]: (row["text_license"], row["notices"]) for row in licenses.find_licenses(frame).collect()}
    assert rows == {0: ("MIT", []), 1: (None, ["GPL-3.0", "MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_long_licenses_titles_and_standard_headers_are_found(spark):
    texts = dict(license_texts.full_texts())
    bsd = license_texts.BSD_3.replace("the copyright holder nor", "Some Company, Inc. nor")
    gpl = """/* This program is free software: you can redistribute it and/or modify
     * it under the terms of the GNU General Public License as published by
     * the Free Software Foundation, either version 3 of the License, or
     * (at your option) any later version. */"""
    cases = [
        ("The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + license_texts.MIT, "MIT", []),
        ("Copyright 2020 Some Company, Inc. All rights reserved.\n\n" + bsd, "BSD-3-Clause", []),
        ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file', None, ["Apache-2.0"]),
        (gpl, None, ["GPL-3.0"]),
    ]
    for license_id in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"):
        cases.append((texts[license_id], license_id, None))
    frame = spark.createDataFrame([(at, case[0]) for at, case in enumerate(cases)], "doc_id long, text string")
    for row in licenses.find_licenses(frame).collect():
        _, license_id, notices = cases[row["doc_id"]]
        assert row["text_license"] == license_id
        assert notices is None or row["notices"] == notices


def test_toxicity_depends_on_the_clause_and_learns_words(spark):
    # Made-up labelled texts; "grolf..." is an invented insult.
    rng = random.Random(1)
    clean = [(" ".join(f"w{rng.randrange(500)}" for _ in range(30)), 0) for _ in range(150)]
    toxic = [(f"{text} you grolf{at}", 1) for at, (text, _) in enumerate(clean[:60])]
    rows = [(at, *row) for at, row in enumerate(clean[60:] + toxic + [("unlabelled", None)])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    texts = ["You are a grolfin", "you idiot, you moron", "He said you are no idiot", "a fine day", "", None]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    scores = [row["score"] for row in sorted(scored, key=lambda row: row["doc_id"])]
    assert min(scores[:2]) > 0.5 > max(scores[2:])
    assert toxicity.train(labelled.drop("toxic"), labelled.drop("text").limit(0)).bias == toxicity.BIAS


@pytest.mark.parametrize(
    "aimed, plain, denied, quoted, threat",
    [
        # Made-up sentences, one line each for English, German, French and Spanish.
        ("you are an idiot", "an idiot", "you are no idiot", "he said you are an idiot", "I will hurt you"),
        ("du bist ein Trottel", "ein Trottel", "du bist kein Trottel", "sie sagte du bist ein Trottel", "ich werde dich verletzen"),
        ("tu es un crétin", "un crétin", "tu n'es pas un crétin", "elle écrit que tu es un crétin", "je vais te frapper"),
        ("tú eres un imbécil", "un imbécil", "tú nunca eres un imbécil", "dijo que tú eres un imbécil", "te voy a golpear"),
    ],
)
def test_clauses_change_what_a_hostile_word_counts(aimed, plain, denied, quoted, threat):
    lexer, grammar = toxicity.Lexer(frozenset(), frozenset()), toxicity.build_grammar()
    names = list(toxicity.WEIGHTS)
    for text, symbol in ((aimed, "a"), (plain, "i"), (denied, "d"), (quoted, "q"), (threat, "A")):
        counts = dict(zip(names, toxicity.count_symbols(lexer(text), grammar)))
        assert counts[symbol] == 1 and sum(counts.values()) - counts["h"] == 1, text
    model = toxicity.Model(frozenset(), frozenset(), tuple(toxicity.WEIGHTS.values()), toxicity.BIAS)
    scores = [model.score(np.array(toxicity.count_symbols(lexer(text), grammar))) for text in (aimed, plain, threat, denied, quoted, "")]
    assert scores[0] > scores[1] > scores[2] > scores[3] == scores[4] > scores[5]


def test_doubtful_words_count_only_near_each_other():
    far = "o" * toxicity.NEARBY
    assert toxicity.settle_doubts("?oo?o") == "iooio"
    assert toxicity.settle_doubts("i?|o") == "ii|o"
    assert toxicity.settle_doubts(f"?{far}?{far}i") == f"o{far}o{far}i"
    assert toxicity.settle_doubts("?") == "o" and toxicity.settle_doubts("") == ""


def test_toxicity_keeps_further_columns_and_gives_every_row_a_score(spark):
    model = toxicity.Model(frozenset({"=grolf"}), frozenset(), tuple(toxicity.WEIGHTS.values()), toxicity.BIAS)
    rows = [(1, "grolf, you grolf", "x", 1.0), (1, "grolf, you grolf", "x", 1.0), (None, None, None, None), (2, "ä " * 1_000_000, "y", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, counts string, Score double")
    scored = toxicity.score(docs, model)
    assert scored.columns == ["doc_id", "counts", "score"]
    found = sorted((row["doc_id"] or 0, row["counts"], row["score"] > 0.5) for row in scored.collect())
    assert found == [(0, None, False), (1, "x", True), (1, "x", True), (2, "y", False)]
    assert toxicity.score(docs.limit(0), model).count() == 0
