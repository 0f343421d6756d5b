"""From raw documents to training tokens: filter, deduplicate, mix and tokenize a corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before
it left. ``run`` writes every stage's result to the cluster's shared folder before the next
one reads it, so a lost executor never reaches back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from release_audit.llm import bpe, mixing, quality, simhash, substrings
from release_audit.session import new_run_dir, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the current quality policy."""
    return quality.quality_filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that stand earlier in the corpus."""
    return substrings.remove_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes from each source as many words as its weight asks for."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text and checks that its tokens decode to it."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [("quality rules", keep_good), ("near-duplicates", drop_near_copies), ("repeated passages", drop_repeated_passages),
          ("source mix", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
