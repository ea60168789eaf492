import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import text as T
from tessera.plans import text as plans
from tessera.functions.text import python_float_repr, python_str_repr
from tests.oracle import assert_same_rows

GOLDEN_LINES = ["to be  or not", " to be ", "", "To be, or\tnot"]


def lines_df(spark, lines):
    return spark.createDataFrame([(s,) for s in lines], "line string")


def test_tokenize_keeps_empty_pieces(spark):
    pieces = T.tokenize(lines_df(spark, GOLDEN_LINES))
    words = [r.word for r in pieces.collect()]
    assert len(words) == 13 and words.count("") == 4
    assert T.drop_empty_tokens(pieces).count() == 9


def test_word_count_golden(spark):
    got = {r.word: r["count"] for r in T.word_count(lines_df(spark, GOLDEN_LINES)).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1, "To": 1, "be,": 1, "or\tnot": 1}


def test_python_repr_matches_python(spark):
    # Made-up keys covering every quoting and escaping rule.
    keys = ["it's", '"q"', "a'\"b", "a\\b", "für", "", "tab\there", "nb sp", "soft­hy",
            "zw​j", "emoji\U0001F600", "ctl\x07", "line\nbreak", "cr\r", "del\x7f", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(python_str_repr("k")).collect()]
    assert got == [repr(k) for k in keys]


def test_python_float_repr(spark):
    values = [0.25, 0.0005, 1e-05, 1.0, 123456789.0, 1e16, 1.5e16, 2.5e-10, 0.1, 1 / 3, 0.0,
              12345.678, 1e-4, 9.999e15, 3.0e-320]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(python_float_repr("x")).collect()]
    assert got == [repr(v) for v in values]


def test_word_count_matches_sql(spark, sf001):
    assert_same_rows(plans.word_count_job(spark, sf001), sf001, plans.WORD_COUNT_SQL)


def test_word_count_variants_agree(spark, sf001):
    base = plans.word_count_job(spark, sf001)
    for other in (plans.word_count_repartitioned_job(spark, sf001),
                  plans.word_count_stages_job(spark, sf001)):
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_counts_sum_to_tokens(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "corpus_lines.parquet"))
    total = lines.select(F.sum(F.size(F.filter(F.split("line", " ", -1), lambda t: t != "")))).first()[0]
    assert plans.word_count_job(spark, sf001).agg(F.sum("count")).first()[0] == total


def test_count_pair_lines_parse_back(spark, sf001):
    import ast
    rows = plans.count_pair_lines(spark, sf001).collect()
    counts = {r.word: r["count"] for r in plans.word_count_job(spark, sf001).collect()}
    parsed = dict(ast.literal_eval(r.line) for r in rows)
    assert parsed == counts


@pytest.mark.parametrize("name", ["FIRST_LINES", "WORD_COUNT_PER_FILE", "WORD_COUNT_PER_COLLECTION",
                                  "TOP_WORDS", "TOP_WORDS_PER_LANGUAGE", "WORD_LENGTH_HISTOGRAM",
                                  "BIGRAM_COUNT", "DOCUMENT_FREQUENCY", "TF_IDF",
                                  "TERM_DOCUMENT_MATRIX", "CORPUS_FILE_STATS", "WORD_COOCCURRENCE", "WORD_COUNT_PER_DAY", "TOPIC_KEYWORDS"])
def test_text_jobs_match_sql(spark, sf001, name):
    job = getattr(plans, name.lower())
    assert_same_rows(job(spark, sf001), sf001, getattr(plans, name + "_SQL"))


def test_inverted_index_consistent(spark, sf001):
    idx = plans.inverted_index(spark, sf001)
    df = plans.document_frequency(spark, sf001)
    joined = idx.join(df, "word")
    assert joined.where(F.size("paths") != F.col("n_files")).count() == 0
    assert joined.count() == df.count()
    assert idx.where(F.col("paths") != F.array_sort(F.array_distinct("paths"))).count() == 0


def test_file_similarity_matches_brute_force(spark, sf001):
    assert_same_rows(plans.file_similarity(spark, sf001), sf001, plans.FILE_SIMILARITY_SQL)


def test_cooccurrence_over_several_blocks(spark):
    got = {(r.word_a, r.word_b): r.n_lines for r in T.word_cooccurrence(
        lines_df(spark, ["e d c b a a", "e d c b a a", "b a", "", "a"]), block=2).collect()}
    want = {(a, b): 2 for a in "abcde" for b in "abcde" if a < b}
    assert got == want | {("a", "b"): 3}


def test_repeated_lines(spark):
    # Made-up lines: one in two files, one twice in the same file, blank ones in both.
    rows = [("f", "x y"), ("f", "x y"), ("g", "x y"), ("f", "twice"), ("f", "twice"), ("f", " "), ("g", " "), ("g", "X y")]
    got = T.repeated_lines(spark.createDataFrame(rows, "path string, line string")).collect()
    assert [tuple(r) for r in got] == [("x y", 2, 3)]


def test_partition_count(spark, sf0001):
    row = plans.partition_count(spark, sf0001).first()
    assert row.n_partitions_after == 4 and row.n_partitions_before >= 1
    assert row.n_lines == spark.read.parquet(os.path.join(sf0001, "corpus_lines.parquet")).count()
