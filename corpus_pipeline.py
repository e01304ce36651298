"""From raw documents to a tokenized training corpus, in five stages.

Each stage works on what the one before it kept, written as Parquet and read back, so
a failed stage starts again from a file. A stage is a function of (spark, docs, base_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.decontamination import decontaminate
from reelrank.llm.languages import identify_languages, learn_dictionaries
from reelrank.llm.mixing import MAX_REPEATS, mix_sources
from reelrank.llm.near_duplicates import near_duplicate_groups
from reelrank.llm.tables import read_table, stored
from reelrank.llm.token_files import tokenized


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters, and those between two languages."""
    found = identify_languages(docs, learn_dictionaries(docs))
    return found.where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once."""
    groups = near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    known = docs.where(F.col("doc_id").isNotNull()).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item."""
    return decontaminate(docs, read_table(spark, base_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document stays at least once."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the token files and describe them."""
    return tokenized(docs)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("token_files", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``<base_dir>/documents.parquet``; the result describes the token files."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline_{name}")
    return docs
