"""Ready-made jobs over the folder ``base``: one per text operator, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdrecon.llm import classifier
from herdrecon.llm.alignment import aligned
from herdrecon.llm.language import held_out, identified, train
from herdrecon.llm.leaks import leaking_documents
from herdrecon.llm.line_runs import without_repeated_lines
from herdrecon.llm.lm_scoring import scored
from herdrecon.llm.mixing import taken_words
from herdrecon.llm.near_copies import near_copy_groups
from herdrecon.llm.quality import judged
from herdrecon.llm.repeats import without_repeats
from herdrecon.llm.search import ranked
from herdrecon.llm.sharding import sharded
from herdrecon.llm.warc import archived


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold benchmark items, also re-parameterised ones, with the items' ids."""
    return leaking_documents(read(spark, base, "documents"), read(spark, base, "benchmark"))


def target_likeness(spark: SparkSession, base: str) -> DataFrame:
    """How much more each document reads like the documents labelled good than like the corpus; lower is closer."""
    good = read(spark, base, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return scored(read(spark, base, "documents"), good)


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines per document, how many repeat an earlier document's, and the SHA-256 of what stays."""
    return without_repeated_lines(read(spark, base, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, and whether it was held out from training."""
    docs = read(spark, base, "documents")
    return identified(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words per document, how many belong to passages of 50 words of an earlier document, and the SHA-256 of the rest."""
    return without_repeats(read(spark, base, "documents"), 50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The words that a mix of the sources by weight takes of each document."""
    return taken_words(read(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of each document and the component of near copies it belongs to."""
    return near_copy_groups(read(spark, base, "documents"), shingle=3, max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents with the shard of each among 128."""
    return sharded(read(spark, base, "documents"), 128)


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """The counts behind the quality rules for each document, and whether it is kept."""
    return judged(read(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives and list their records as read back."""
    return archived(read(spark, base, "pages"))


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked(read(spark, base, "documents"), read(spark, base, "benchmark"))


def token_alignment(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document; their files are in ``tokenizers`` or ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return aligned(read(spark, base, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """How good each document's text is by the labelled ones, and whether its label was held out."""
    docs = read(spark, base, "documents")
    machine = classifier.train(docs, read(spark, base, "labels"))
    return classifier.classified(docs, machine).select(
        "doc_id", classifier.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
