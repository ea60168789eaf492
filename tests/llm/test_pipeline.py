"""The stages of the corpus pipeline on small documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import packing


def test_stages_keep_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns
        assert 0.5 * n < docs.count() <= n
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {
        r.doc_id for r in docs.select("doc_id").collect()}
    filled = {r.sequence_id: r.n for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()}
    assert {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()} == filled
