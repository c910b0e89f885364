"""The corpus pipeline: raw documents to shards of a weighted, clean training mix.

Five stages in order, each on the Parquet output of the one before:

1. documents whose language can't be told go;
2. of near copies, one document stays;
3. documents that hold benchmark items go;
4. sources are mixed to their target weights, which drops and repeats documents;
5. each document is assigned its shard.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus")   # a folder with documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdrecon.llm import common, language, leaks, mixing, near_copies, sharding
from herdrecon.llm.queries import read


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents whose language can't be told; null and empty texts are among them."""
    return language.with_known_language(docs, language.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_copies.without_near_copies(docs, shingle=3, max_bits=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold items of the benchmark table."""
    return leaks.without_leaks(docs, read(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source's share of the words; documents of wanted sources may repeat."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the column ``shard``."""
    return sharding.sharded(docs, 128)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``. Every stage's result is written to the work folder."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = common.written(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
