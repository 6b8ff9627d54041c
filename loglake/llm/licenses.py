"""Licence detection by digests of canonical texts, in Spark's own functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.common import other_columns, row_key
from loglake.llm.license_texts import headers, known_texts

# Patterns of equivalent spellings in lower-case text, and what stands for them.
SPELLINGS = {
    r"\blicence": "license",
    r"\bsub-licen[cs]e": "sublicense",
    r"\bnon-?infringement": "noninfringement",
    r"\bcopyright (?:owner|holder)": "copyright holder",
    r"&": " and ",
    r"\b(?:version |ver\.? ?|v)(?=\d)": "version ",
    r"\bhttps?://": "",
}
# The holder's name inside a condition, in canonical text, and what stands for it.
HOLDER = r"\bneither the names? of (?:[^ ]+ ){1,30}?nor the names? of (?:its |any |the )?contributors"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
# A line that only says who holds the copyright.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}©]*(?:copyright\b|\(c\)|©)(?=[^\n]*(?:\d{4}|\(c\)|©))[^\n]*$"


def canonical(text: Column) -> Column:
    """Lower case without copyright lines and punctuation, in one spelling, with single spaces."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    plain = reduce(lambda column, item: F.regexp_replace(column, item[0], item[1]), SPELLINGS.items(), plain)
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, HOLDER, ANY_HOLDER)


def find_licenses(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add text_digest, text_license and notices to a table of texts.

    text_digest is the SHA-256 of the canonical text, and text_license the licence
    whose whole text has that digest.  ``notices`` lists, in order, the licences
    named by a line of the text that is a complete notice, or by a standard header,
    however its lines are broken.  Licences that end with their own header as an
    example have that notice too.  A null text has a null
    digest; no match gives a null licence and an empty list.  The text itself is
    not returned; columns with the names of the added ones are replaced.
    """
    spark = df.sparkSession
    known = spark.createDataFrame(known_texts(), "license_id string, known string")
    # A fixed list of texts, so it is small whatever the table holds.
    known = F.broadcast(known.groupBy(F.sha2(canonical(F.col("known")), 256).alias("digest")).agg(F.min("license_id").alias("license_id")))

    kept = [f"`{field.name}`" for field in other_columns(df, text_col, "text_digest", "text_license", "notices")]
    text = F.col(f"`{text_col}`")
    rows = df.select(F.struct(*kept).alias("row"), text.alias("text"))
    rows = rows.select("row", row_key("row", "text").alias("key"), "text")

    # Every notice of the list names a licence or a public deed; other lines need no digest.
    lines = rows.select("key", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike("(?i)licen[cs]ed|released|distributed|published"))
    lines = lines.withColumn("digest", F.sha2(canonical(F.col("line")), 256))
    notices = lines.join(known, "digest").groupBy("key").agg(F.sort_array(F.collect_set("license_id")).alias("notices"))

    # The words of a header run over several lines, so they are looked up in the whole text.
    words = spark.createDataFrame(headers(), "license_id string, words string").select("license_id", canonical(F.col("words")).alias("words"))
    whole = rows.select("row", "key", canonical(F.col("text")).alias("plain"))
    named = F.array(*(F.when(F.contains(F.concat("plain", F.lit(" ")), F.lit(f"{row['words']} ")), row["license_id"]) for row in words.collect()))
    whole = whole.select("row", "key", F.sha2("plain", 256).alias("text_digest"), F.array_compact(named).alias("named"))
    whole = whole.join(known.withColumnRenamed("digest", "text_digest"), "text_digest", "left")
    none = F.array().cast("array<string>")
    found = F.sort_array(F.array_union(F.coalesce("notices", none), F.coalesce("named", none)))
    return whole.join(notices, "key", "left").select("row.*", "text_digest", F.col("license_id").alias("text_license"), found.alias("notices"))
