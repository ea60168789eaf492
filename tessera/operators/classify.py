"""Multinomial Naive Bayes over document word counts, as Spark aggregations and joins.

Training sums word counts per label; scoring joins each document's words
with the per-label log probabilities, so only the words a document holds
are touched.  A word a label never saw gets the Laplace-smoothed floor,
which is folded into a per-label constant times the document length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

MAX_LABELS = 10_000  # labels are a catalog vocabulary; the list is copied into every scoring task


def train(doc_words: DataFrame, labels: DataFrame, label_col: str, alpha: float = 1.0):
    """Fit on ``doc_words (doc, word, count)`` joined with ``labels (doc, label_col)``.

    Returns ``(word_scores, label_consts, label_values)``.
    """
    labelled = doc_words.join(labels, "doc")
    per_word = labelled.groupBy(label_col, "word").agg(F.sum("count").alias("n"))
    vocab = labelled.select("word").distinct().count()
    totals = per_word.groupBy(label_col).agg(F.sum("n").alias("total"))
    docs = labels.join(doc_words.select("doc").distinct(), "doc")
    n_docs = docs.count()
    priors = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_docs"))
    consts = (totals.join(priors, label_col)
              .select(label_col,
                      F.log(F.col("n_docs") / F.lit(n_docs)).alias("log_prior"),
                      (math.log(alpha) - F.log(F.col("total") + F.lit(alpha * vocab))).alias("log_floor"))
              .checkpoint())
    values = [r[label_col] for r in consts.select(label_col).limit(MAX_LABELS + 1).collect()]
    if len(values) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} labels")
    scores = (per_word.select(label_col, "word", (F.log(F.col("n") + F.lit(alpha)) - math.log(alpha)).alias("log_boost"))
              .checkpoint())
    return scores, consts, values


def predict(doc_words: DataFrame, model, label_col: str, pred_col: str) -> DataFrame:
    """The most likely label per document (ties to the smaller label)."""
    scores, consts, values = model
    lengths = doc_words.groupBy("doc").agg(F.sum("count").alias("len"))
    base = (lengths.select("doc", "len", F.explode(F.array(*[F.lit(v) for v in values])).alias(label_col))
            .join(F.broadcast(consts), label_col)
            .select("doc", label_col, (F.col("log_prior") + F.col("len") * F.col("log_floor")).alias("base")))
    boost = (doc_words.join(scores, "word")
             .groupBy("doc", label_col).agg(F.sum(F.col("count") * F.col("log_boost")).alias("boost")))
    total = (base.join(boost, ["doc", label_col], "left")
             .select("doc", label_col, (F.col("base") + F.coalesce("boost", F.lit(0.0))).alias("score")))
    best = Window.partitionBy("doc").orderBy(F.col("score").desc(), F.col(label_col).asc())
    return (total.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select("doc", F.col(label_col).alias(pred_col)))


def holdout_split(labels: DataFrame, fraction_tenths: int = 2):
    """A deterministic split by a hash of the document id: about ``fraction_tenths``/10 held out."""
    held = F.pmod(F.xxhash64("doc"), F.lit(10)) < fraction_tenths
    return labels.where(~held), labels.where(held)
