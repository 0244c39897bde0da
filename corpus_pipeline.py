"""Prepare a training corpus: identify languages, drop near copies and benchmark passages, mix and shard.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table.
Every stage is written to the shared folder named by ``spark.checkpoint.dir``
and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxlake.llm import decontaminate, jaccard_join, language, mixing, sharding
from fxlake.llm.queries import N_SHARDS, table
from fxlake.sources.lake import new_scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language and fill in missing ones."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.keep_one_per_group(docs, n=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.take_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of every document."""
    return sharding.shard_documents(docs, N_SHARDS)


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the folder's documents; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
