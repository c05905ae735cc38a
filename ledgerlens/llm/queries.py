"""Corpus reports over one folder of tables; each takes (spark, path) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (decontaminate, divergence, hamming_search, jaccard_join, licenses, line_dedup, mixing,
                            pii, quality_rules, token_files)
from ledgerlens.llm.staging import new_folder
from ledgerlens.sources.tables import read_table

ACCEPTED = 0.3


def held_out() -> Column:
    """Documents whose labels are never learnt from, so that scores can be measured on them."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def without_boilerplate(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the lines that recur across their source's documents."""
    docs = read_table(spark, path, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs)


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data of every document: counts by kind, all places, and a digest of the undisguised ones."""
    found = pii.find_personal_data(read_table(spark, path, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = pii.spans_text(F.filter("spans", lambda s: ~s["disguised"]))
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(plain, 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its shingle count and the smallest id of its near-duplicate group."""
    return jaccard_join.near_duplicates(read_table(spark, path, "documents"))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return hamming_search.nearest(read_table(spark, path, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.contaminated(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written."""
    folder = new_folder(read_table(spark, path, "documents"), "tokens")
    token_files.write_tokens(read_table(spark, path, "documents"), folder, token_files.default_tokenizer())
    return token_files.read_entries(spark, folder)


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Known licences that a document is, or names in a line."""
    return licenses.license_matches(read_table(spark, path, "documents"), licenses.known_licenses(spark))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    docs, labels = read_table(spark, path, "documents").select("doc_id", "text"), read_table(spark, path, "labels")
    scored = quality_rules.score_quality(docs, labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def training_mixture(spark: SparkSession, path: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics get their target shares of tokens."""
    docs = mixing.with_topics(read_table(spark, path, "documents")).drop("text", "n_chars")
    return mixing.sample_mixture(docs)


def source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How far each source's words are from the other sources of its language, and which terms it overuses."""
    return divergence.source_divergence(read_table(spark, path, "documents"))
