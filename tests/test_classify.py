import math

from tessera.operators import classify as C
from tessera.plans import classify as plans


def test_naive_bayes_small(spark):
    # Made-up documents with words that lean to one label.
    rows = [("d1", "ball", 3), ("d1", "goal", 2), ("d2", "stock", 4), ("d2", "bank", 1),
            ("d3", "goal", 1), ("d3", "ball", 1), ("d4", "bank", 2), ("d4", "stock", 1),
            ("u1", "goal", 2), ("u2", "stock", 1), ("u2", "unknown", 5)]
    words = spark.createDataFrame(rows, "doc string, word string, count long")
    labels = spark.createDataFrame([("d1", "sport"), ("d2", "finance"), ("d3", "sport"), ("d4", "finance")],
                                   "doc string, topic string")
    model = C.train(words, labels, "topic")
    got = {r.doc: r.pred for r in C.predict(words.where("doc like 'u%'"), model, "topic", "pred").collect()}
    assert got == {"u1": "sport", "u2": "finance"}


def test_fill_outputs_only_unlabelled_with_tokens(spark, sf001):
    files = {r.path: r for r in spark.read.parquet(f"{sf001}/corpus_files.parquet").collect()}
    for r in plans.language_fill(spark, sf001).collect():
        assert files[r.path].lang is None and r.lang_pred in {"en", "de", "fr", "es"}
    for r in plans.topic_classifier(spark, sf001).collect():
        assert files[r.path].topic is None


def test_holdout_accuracy_at_scale(spark, sf001):
    import os
    sf01 = os.path.join(os.path.dirname(sf001), "sf0.1")
    lang = plans.language_fill_holdout(spark, sf01).first()
    topic = plans.topic_classifier_holdout(spark, sf01).first()
    assert lang.n_held_out > 0 and lang.accuracy >= 0.95
    assert topic.n_held_out > 0 and topic.accuracy >= 0.80


def test_smoothing_weight_of_unseen_words(spark):
    # Made-up counts: with little smoothing one unseen word outweighs nine common ones.
    words = spark.createDataFrame([("d1", "a", 9), ("d1", "b", 1), ("d2", "a", 1), ("d2", "c", 9),
                                   ("u", "a", 3), ("u", "c", 1)], "doc string, word string, count long")
    labels = spark.createDataFrame([("d1", "x"), ("d2", "y")], "doc string, topic string")

    def predicted(alpha):
        model = C.train(words, labels, "topic", alpha)
        return C.predict(words.where("doc = 'u'"), model, "topic", "pred").first().pred

    def expected(alpha):
        score = {"x": 3 * math.log(9 + alpha) + math.log(alpha), "y": 3 * math.log(1 + alpha) + math.log(9 + alpha)}
        return max(score, key=score.get)

    assert [predicted(a) for a in (1.0, 1e-4)] == [expected(a) for a in (1.0, 1e-4)] == ["x", "y"]
