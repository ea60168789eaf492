"""The operators applied to whole tables: each takes a session and a folder of tables.

Long values are returned as digests, so that results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm import (exact_copies, packing, resampling, secrets, sentence_pieces,
                         shared_lines, simhash, spelling_variants, token_counts, top_scores)
from tessera.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return read_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector against all others."""
    return top_scores.top_scores(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from every document because others share them, and a digest of the rest."""
    return shared_lines.drop_shared_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for every document, by equal text without white space."""
    return exact_copies.exact_copies(read_table(spark, sf_dir, "documents"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    return sentence_pieces.encode_texts(read_table(spark, sf_dir, "documents"), model, decode=True)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by known kind, a digest of their places, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = secrets.scan_secrets(docs, secrets.train_field(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "field")
    return found.select("doc_id", *map(number, secrets.KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_copies(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of the documents with the far more frequent word one letter away."""
    return spelling_variants.document_variants(read_table(spark, sf_dir, "documents"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampling.resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document and whether it exceeds 2048."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
