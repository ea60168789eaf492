import collections
import unicodedata

import pytest
from pyspark.sql import functions as F

from tessera.operators.normalize import casefolded_word_count, normalise_piece
from tessera.plans import corpus as plans
from tessera.plans import graph as graph_plans
from tessera.plans import text as text_plans
from tests.oracle import assert_same_rows


def test_latest_versions_match_sql(spark, sf001):
    assert_same_rows(plans.corpus_latest_versions(spark, sf001), sf001, plans.CORPUS_LATEST_VERSIONS_SQL)


def test_line_validation_matches_sql(spark, sf001):
    assert_same_rows(plans.corpus_line_validation(spark, sf001), sf001, plans.CORPUS_LINE_VALIDATION_SQL)


def test_approx_distinct_within_two_percent(spark, sf001):
    exact_words = text_plans.word_count_job(spark, sf001).count()
    est = plans.distinct_words_approx(spark, sf001).first()[0]
    assert abs(est - exact_words) <= 0.02 * exact_words
    exact_nodes = graph_plans.node_index(spark, sf001).count()
    est = plans.distinct_nodes_approx(spark, sf001).first()[0]
    assert abs(est - exact_nodes) <= 0.02 * exact_nodes


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in text_plans.word_count_job(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_count for r in plans.heavy_hitter_words_approx(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0009 * total and abs(est - counts[w]) <= 0.01 * counts[w]


def test_quantile_ranks(spark, sf001):
    lengths = sorted(len(r.line) for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect())
    n = len(lengths)
    for r in plans.line_length_quantiles_approx(spark, sf001).collect():
        lo = sum(1 for x in lengths if x < r.length)
        hi = sum(1 for x in lengths if x <= r.length)
        assert r.length in lengths
        assert lo - 0.001 * n <= r.q * n <= hi + 0.001 * n


def test_casefold_laws(spark):
    # Made-up lines: the same words in different case, Unicode form, width and spacing.
    lines = ["Straße  Café,", "STRASSE café", "Ｓｔｒａße (café)!", "\t", ""]
    got = {r.word: r["count"] for r in casefolded_word_count(
        spark.createDataFrame([(s,) for s in lines], "line string")).collect()}
    assert got == {"strasse": 3, "café": 3}


def test_casefold_matches_python(spark, sf001):
    lines = [r.line for r in spark.read.parquet(f"{sf001}/corpus_lines.parquet").collect()]
    want = collections.Counter(w for line in lines for w in normalise_piece(line))
    got = {r.word: r["count"] for r in plans.word_count_casefolded(spark, sf001).collect()}
    assert got == dict(want)
