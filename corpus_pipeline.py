"""Preparation of a training corpus from the table of documents, stage by stage.

Every stage reads what its predecessor wrote, so a run that breaks off keeps the
stages it has finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm import packing, parity_join, queries, repeated_passages, toxicity
from loglake.session import run_dir
from loglake.sources.tables import read_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with names for their further columns that no operator uses for its own."""
    return docs.select("doc_id", "text", *(F.col(f"`{name}`").alias(f"own_{name}") for name in docs.columns if name not in ("doc_id", "text")))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents under their names and in their order."""
    return docs.select(*(name if name in ("doc_id", "text") else F.col(f"`own_{name}`").alias(name) for name in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scored = toxicity.score(_set_aside(docs), queries.toxicity_model(spark, sf_dir), score_col="_toxicity", keep_text=True)
    return _restored(scored.where("_toxicity < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that five-word shingles link at a similarity of 0.75.

    The one with the smallest doc_id stays; repeated and missing ids leave one row as well.
    """
    return parity_join.keep_one_of_similar(docs, width=5, percent=75)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has.

    Only texts that lose words change; n_chars follows the text.
    """
    cut = repeated_passages.remove_later_passages(_set_aside(docs).withColumn("_whole", F.col("text")), window=50)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("_whole"))
    size = F.when(F.col("n_removed") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("own_n_chars"))
    return _restored(cut.withColumn("text", text).withColumn("own_n_chars", size), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.tokenize(docs.select("doc_id", "text"), tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
