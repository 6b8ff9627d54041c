"""Jobs over the document, page and embedding tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm import (
    bpe,
    cap_filters,
    inner_product,
    licenses,
    packing,
    parity_join,
    repeated_bytes,
    repeated_passages,
    sharding,
    toxicity,
    warc,
)
from loglake.session import run_dir
from loglake.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in training sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.tokenize(docs, _tokenizer_file("byte_bpe_50k.json"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives written from the pages say about each page when read back."""
    pages = read_table(spark, folder, "pages")
    records = warc.archive_pages(pages, run_dir(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return inner_product.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once byte strings of 400 that occur twice are gone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_bytes.remove_repeats(docs, length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_later_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_later_passages(docs, window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings whose cosine is 0.95 or more."""
    linked = cap_filters.link_near_vectors(read_table(spark, folder, "embeddings"), cosine=0.95)
    return linked.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of five-word shingles are similar by 0.75 or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return parity_join.join_similar(docs, width=5, percent=75)


def _in_training_folds(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """A model learned from four of the five folds of labelled documents."""
    labels = read_table(spark, folder, "labels").where(_in_training_folds("doc_id")).select("doc_id", "toxic")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.train(docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its fold was held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        F.coalesce(~_in_training_folds("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which known licence each document is, and which licences its notices name."""
    return licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in eight randomly ordered shards, and where a ninth shard would move it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, run_dir(spark, "shards"), shards=8)
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = written.withColumn("size", (F.octet_length(text) + 1).cast("long")).withColumn("text_crc32", F.crc32(text))
    return sharding.number_slots(sizes.drop("text")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
