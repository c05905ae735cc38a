"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with the same columns; the last one returns the index of the token files.
``run`` stores what each stage keeps before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, jaccard_join, mixing, quality_rules, token_files
from ledgerlens.llm.queries import ACCEPTED, held_out
from ledgerlens.llm.staging import new_folder, stored
from ledgerlens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the quality rules accept."""
    scored = quality_rules.score_quality(docs, read_table(spark, path, "labels"), ~held_out())
    return scored.where(F.col("score") >= ACCEPTED).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The first document of each near-duplicate group; documents without an id stay."""
    groups = jaccard_join.near_duplicates(docs)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.contaminated(docs, read_table(spark, path, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents drawn to the target shares of sources, languages and topics; those of scarce groups repeat."""
    return mixing.repeated(mixing.sample_mixture(mixing.with_topics(docs))).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token files of all documents, and each one's place in them."""
    folder = new_folder(docs, "tokens")
    token_files.write_tokens(docs, folder, token_files.default_tokenizer())
    return token_files.read_entries(spark, folder)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents of one folder of tables."""
    docs = read_table(spark, path, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, path), name.replace(" ", "-").lower())
    return docs
