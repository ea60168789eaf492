"""Exactness at the edges of the matrix operators."""

from pyspark.sql import functions as F

from tessera.operators import linalg


def test_random_matrix_rows_are_exact_beyond_53_bits(spark):
    cols = 10 ** 8
    last = linalg.random_matrix(spark, cols, cols).where(F.col("i") < 0)
    plan = last._jdf.queryExecution().optimizedPlan().toString()
    assert " div " in plan
    row = spark.range(9_999_999_999_999_999, 10 ** 16).select(F.expr(f"id div {cols}")).first()[0]
    assert row == 99_999_999


def test_skewed_join_keeps_rows_without_a_key(spark):
    big = spark.createDataFrame([(1, i) for i in range(200)] + [(None, 200)], "k long, x long")
    other = spark.createDataFrame([(1, "a")], "key long, y string")
    joined = linalg.skew_safe_join(big, other, "k", "key", "left", hot=[1])
    assert joined.count() == 201


def test_latest_cells_aggregate_without_a_sort(spark):
    cells = spark.createDataFrame([("a", 1, 1, 5, "2026-01-01"), ("a", 1, 1, None, "2026-01-02")],
                                  "matrix string, i long, j long, v long, written_at string")
    latest = linalg.latest_cells(cells.withColumn("written_at", F.to_timestamp("written_at")))
    assert [r.v for r in latest.collect()] == [None]
    assert "SortAggregate" not in latest._jdf.queryExecution().toString()
