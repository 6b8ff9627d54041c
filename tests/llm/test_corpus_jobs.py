"""The corpus jobs on a folder of tables, and the pipeline stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from loglake.llm import queries
from loglake.sources.tables import read_table


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_toxicity_is_mostly_right(spark, mid_dir):
    scored = queries.document_toxicity(spark, mid_dir).where("held_out")
    labelled = scored.join(read_table(spark, mid_dir, "labels"), "doc_id").select("predicted", "toxic").collect()
    assert sum(row["predicted"] == row["toxic"] for row in labelled) >= 0.95 * len(labelled) > 0


def test_toxic_texts_of_every_language_are_caught(spark, large_dir):
    scored = queries.document_toxicity(spark, large_dir).where("held_out")
    labelled = scored.join(read_table(spark, large_dir, "labels"), "doc_id").join(read_table(spark, large_dir, "documents"), "doc_id")
    rates = labelled.groupBy("lang", "toxic").agg(F.avg("predicted").alias("rate")).collect()
    caught = {row["lang"]: row["rate"] for row in rates if row["toxic"] == 1}
    assert set(caught) == {"en", "de", "fr", "es"} and min(caught.values()) >= 0.8
    assert max(row["rate"] for row in rates if row["toxic"] == 0) <= 0.05


def test_pipeline_stages_keep_the_document_columns(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), stage(spark, left, small_dir)
        assert left.columns == docs.columns and 0 < left.count() <= before
    placed = corpus_pipeline.run(spark, small_dir)
    assert placed.select("doc_id").distinct().count() == left.count()


def test_one_row_of_similar_documents_stays_whatever_their_ids(spark, small_dir):
    one, other, third = (" ".join(f"{name}{at}" for at in range(60)) for name in "abc")
    rows = [(7, one, "x"), (7, one, "x"), (7, one, "y"), (9, one + " end", "x"), (None, one, "x")]
    rows += [(7, other, "x"), (None, third, "x"), (None, third, "x"), (None, third + " end", "x")]
    rows += [(1, "", "x"), (1, "", "x"), (2, "", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert left.columns == docs.columns
    found = sorted((row["doc_id"] or 0, (row["text"] or "")[:2]) for row in left.collect())
    assert found == [(0, ""), (0, "c0"), (1, ""), (2, ""), (7, "a0"), (7, "b0")]


def test_pipeline_stages_keep_columns_that_operators_use_for_their_own(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(30)
    for name in ("counts", "kept", "n_words", "n_removed", "score", "row"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.cut_repeated_passages):
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns
        assert all(row[name] == f"{name}{row['doc_id']}" for row in left.collect() for name in ("counts", "kept", "n_words", "n_removed", "score", "row"))
