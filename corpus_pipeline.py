"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it
kept.  Its result is written as Parquet and read again for the next stage, so a
failure repeats one stage at most.  All stages but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import exact_copies, packing, perplexity, queries, secrets, simhash
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity stays within the limit of their language."""
    return perplexity.keep_good_documents(docs, queries.trusted_documents(spark, sf_dir))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with all secrets masked."""
    return secrets.mask_secrets(docs, secrets.train_field(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its tokens and its place in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality", good_text),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table of documents; the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
