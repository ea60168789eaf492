import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import linalg as L
from tessera.plans import matrix as plans
from tests.oracle import assert_same_rows, rows_of_spark

A = [[1, 2, 0], [0, 0, 0], [4, -1, 3], [2, 5, 7]]
B = [[2, 1], [3, 0], [-1, 4]]
X = [2, 3, -1]


def dense_df(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i long, vals array<long>")


def cells_of(spark, rows):
    return L.dense_to_cells(dense_df(spark, rows))


def vec_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "idx long, v long")


def as_dense(df, n_rows, n_cols):
    out = np.zeros((n_rows, n_cols), dtype=np.int64)
    for r in df.collect():
        out[r[0], r[1]] = r[2]
    return out


def test_golden_products(spark):
    a, b = cells_of(spark, A), cells_of(spark, B)
    mv = {r.idx: r.v for r in L.matvec(a, vec_df(spark, X)).collect()}
    assert mv == {0: 8, 1: 0, 2: 2, 3: 12}
    mm = as_dense(L.matmul(a, b), 4, 2)
    assert mm.tolist() == [[8, 1], [0, 0], [2, 16], [12, 30]]
    small = {r.idx: r.v for r in L.matvec_dense(dense_df(spark, A), L.dense_vector(vec_df(spark, X), 3)).collect()}
    assert small == mv


def test_skew_safe_join_equals_plain_join(spark):
    # Made-up skewed matrix: column 0 holds most cells.
    rows = [(i, 0, i % 7) for i in range(400)] + [(i, 1 + i % 5, 1) for i in range(50)]
    a = spark.createDataFrame(rows, "i long, j long, v long")
    x = vec_df(spark, [3, 1, 4, 1, 5, 9])
    got = sorted(rows_of_spark(L.matvec(a, x, skew_safe=True)))
    want = sorted(rows_of_spark(L.matvec(a, x, skew_safe=False)))
    assert got == want
    assert L.hot_keys(a, "j") == [0]


def test_dense_round_trip(spark):
    cells = cells_of(spark, A)
    back = sorted((r.i, list(r.vals)) for r in L.cells_to_dense(cells, 4, 3).collect())
    assert back == list(enumerate(A))


def test_identity_product(spark):
    eye = cells_of(spark, np.eye(3, dtype=int).tolist())
    assert as_dense(L.matmul(cells_of(spark, A), eye), 4, 3).tolist() == A


def test_matrix_power_and_power_iteration(spark):
    c = [[1, 2, 0], [0, 1, 3], [1, 0, 1]]
    cells = cells_of(spark, c)
    want = np.linalg.matrix_power(np.array(c), 8)
    assert as_dense(L.matrix_power(cells, 8), 3, 3).tolist() == want.tolist()
    u = np.ones(3)
    for _ in range(50):
        w = np.array(c) @ u
        u = w / w.sum()
    got = {r.idx: r.v for r in L.power_iteration(cells, 3, 50).collect()}
    assert all(abs(got[i] - u[i]) < 1e-12 for i in range(3))


@pytest.mark.parametrize("name,sql", [
    ("matrix_cells_latest", "MATRIX_CELLS_LATEST_SQL"), ("matrix_cells_validation", "MATRIX_CELLS_VALIDATION_SQL"),
    ("column_cells", "COLUMN_CELLS_SQL"), ("matrix_transpose", "MATRIX_TRANSPOSE_SQL"),
    ("matrix_row_sums", "MATRIX_ROW_SUMS_SQL"), ("matrix_column_sums", "MATRIX_COLUMN_SUMS_SQL"),
    ("matrix_sparsity_profile", "MATRIX_SPARSITY_PROFILE_SQL"),
    ("matrix_frobenius_norm", "MATRIX_FROBENIUS_NORM_SQL"),
    ("matvec_big_vector_job", "MATVEC_BIG_VECTOR_SQL"), ("matvec_cells_job", "MATVEC_CELLS_SQL"),
    ("matmul_two_pass_job", "MATMUL_SQL"), ("matmul_pass_sizes", "MATMUL_PASS_SIZES_SQL"),
    ("matmul_chain", "MATMUL_CHAIN_SQL"), ("gram_matrix", "GRAM_MATRIX_SQL"),
    ("dense_to_cells", "DENSE_TO_CELLS_SQL"), ("matvec_small_vector_job", "MATVEC_SMALL_VECTOR_SQL"),
    ("compare_products_job", "COMPARE_PRODUCTS_SQL"), ("random_matrix_job", "RANDOM_MATRIX_SQL"),
    ("random_vector_job", "RANDOM_VECTOR_SQL"), ("matvec_random_job", "MATVEC_RANDOM_SQL"),
])
def test_matrix_jobs_match_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sf001, getattr(plans, sql))


def test_cells_to_dense_shape(spark, sf001):
    rows = plans.cells_to_dense(spark, sf001).collect()
    cat = {r.matrix: r for r in spark.read.parquet(f"{sf001}/matrix_catalog.parquet").collect()}
    assert sorted(r.i for r in rows) == list(range(cat["b"].n_rows))
    assert {len(r.vals) for r in rows} == {cat["b"].n_cols}
    cells = {(r.i, r.j): r.v for r in plans.matrix_transpose(spark, sf001).collect()}
    for r in rows:
        for j, v in enumerate(r.vals):
            assert v == cells.get((j, r.i), 0)


def test_dense_rows_and_vector_validation_totals(spark, sf001):
    n = spark.read.parquet(f"{sf001}/dense_rows.parquet").count()
    assert plans.dense_rows_validation(spark, sf001).agg(F.sum("n_rows")).first()[0] == n
    bad = plans.vector_entries_validation(spark, sf001)
    assert bad.groupBy("vector", "idx").count().where("count > 1").count() == 0


def test_factorization_fits_low_rank(spark):
    # Made-up rank-2 matrix of integers.
    u = np.array([[1, 2], [2, 1], [0, 3], [3, 0], [1, 1], [2, 2]])
    v = np.array([[1, 0, 2, 1], [0, 1, 1, 2]])
    full = u @ v
    rows = [(int(i), int(j), int(full[i, j])) for i in range(6) for j in range(4)]
    from tessera.operators.factorize import factorize
    got = factorize(spark.createDataFrame(rows, "i long, j long, v long"), rank=4, iterations=30, reg=0.001)
    err = [abs(r.estimate - r.v) for r in got.collect()]
    assert len(err) == 24 and max(err) < 0.25


def test_power_iteration_keeps_last_vector_when_sum_is_zero(spark):
    # Nilpotent made-up matrix: C u becomes 0 after two steps.
    cells = spark.createDataFrame([(0, 1, 1), (1, 2, 1)], "i long, j long, v long")
    u = np.ones(3)
    for _ in range(50):
        w = np.array([[0, 1, 0], [0, 0, 1], [0, 0, 0]]) @ u
        if w.sum() == 0:
            break
        u = w / w.sum()
    got = {r.idx: r.v for r in L.power_iteration(cells, 3, 50).collect()}
    assert [got[i] for i in range(3)] == list(u)
