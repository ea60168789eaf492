"""Label catalogued files from their words: missing languages and hand-set topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import classify as C
from tessera.operators import text as T
from tessera.operators.quality import latest_versions
from tessera.operators.themes import file_words, themes
from tessera.sources.tables import read_table


def _inputs(spark, tables_dir, label_col):
    lines = read_table(spark, tables_dir, "corpus_lines").select("path", "line")
    files = read_table(spark, tables_dir, "corpus_files").select("path", label_col)
    doc_words = (T.word_count(lines, by=["path"]).withColumnRenamed("path", "doc")
                 .join(files.select(F.col("path").alias("doc")), "doc", "left_semi").checkpoint())
    labelled = files.where(F.col(label_col).isNotNull()).select(F.col("path").alias("doc"), label_col)
    unlabelled = files.where(F.col(label_col).isNull()).select(F.col("path").alias("doc"))
    return doc_words, labelled, unlabelled


def _fill(spark, tables_dir, label_col, pred_col):
    doc_words, labelled, unlabelled = _inputs(spark, tables_dir, label_col)
    model = C.train(doc_words, labelled, label_col)
    targets = doc_words.join(unlabelled, "doc", "left_semi")
    return C.predict(targets, model, label_col, pred_col).select(F.col("doc").alias("path"), pred_col)


def _holdout(spark, tables_dir, label_col):
    doc_words, labelled, _ = _inputs(spark, tables_dir, label_col)
    train_labels, test_labels = C.holdout_split(labelled)
    model = C.train(doc_words, train_labels, label_col)
    preds = C.predict(doc_words.join(test_labels, "doc", "left_semi"), model, label_col, "pred")
    scored = preds.join(test_labels, "doc")
    return scored.agg(F.count(F.lit(1)).alias("n_held_out"),
                      F.avg((F.col("pred") == F.col(label_col)).cast("double")).alias("accuracy"))


def language_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of catalogued files whose language is unknown."""
    return _fill(spark, tables_dir, "lang", "lang_pred")


def language_fill_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the language model on about a fifth of the files of known language, held out."""
    return _holdout(spark, tables_dir, "lang")


def topic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted topic of catalogued files without a hand-set topic, trained on the labelled ones."""
    return _fill(spark, tables_dir, "topic", "topic_pred")


def topic_classifier_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the topic model on about a fifth of the labelled files, held out."""
    return _holdout(spark, tables_dir, "topic")


def topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of the newest load of every text file, and the mix of themes in each."""
    return themes(file_words(latest_versions(read_table(spark, tables_dir, "corpus_lines"))))
