"""The operators applied to whole stored tables, with production parameters.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (bpe_codec, chunk_dedup, embedding_duplicates, language_id, license_scan, near_duplicates,
                          quality_rules, repeated_passages, source_mix, target_sampling, toxicity, vector_codes)
from tillwise.llm import token_counts as counts

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; Python workers on this machine find the package where this process found it."""
    root = str(Path(__file__).resolve().parents[2])
    paths = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *paths])
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_text() -> str:
    """The vocabulary file, from the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document, and whether the base checks and the learned rules keep it."""
    return quality_rules.judge_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out third."""
    docs = table(spark, tables_dir, "documents")
    held_out = language_id.is_held_out(F.col("doc_id"))
    model = language_id.learn(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.find_licenses(table(spark, tables_dir, "documents"))


def dedupe_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long passages that an earlier one holds."""
    return chunk_dedup.remove_repeated_chunks(table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    return counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_text(), limit=1024)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return source_mix.words_taken(table(spark, tables_dir, "documents"))


def find_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), threshold=0.95)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    left = repeated_passages.without_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe_codec.round_trip_digests(table(spark, tables_dir, "documents"), tokenizer_text())


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the held-out fifth of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = toxicity.learn(docs, labels.where(~toxicity.is_held_out(F.col("doc_id"))))
    return toxicity.score_documents(docs, model).select(
        "doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what each code loses."""
    return vector_codes.compress(table(spark, tables_dir, "embeddings"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a sample of texts like the benchmark's takes, with the scores of all."""
    return target_sampling.draw_like_target(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
