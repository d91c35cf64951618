"""From raw documents to an encoded training mix.

The stages reject documents of low quality, keep one document of each group of
near-duplicates, cut repeated passages, mix the sources to their target weights
and encode the mix.  Each stage reads the Parquet table that the one before it
wrote, so a run can be taken up again after any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import bpe_codec, near_duplicates, quality_rules, repeated_passages, source_mix
from tillwise.llm.queries import table, tokenizer_text
from tillwise.session import shared_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base checks and the learned rules."""
    return quality_rules.accepted_documents(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long passages that occur more than once."""
    return repeated_passages.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: never, once or twice."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe_codec.encode_documents(docs, tokenizer_text())


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, ids`` of the training mix made from the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    folder = shared_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
