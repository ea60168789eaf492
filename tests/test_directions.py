"""Main directions against dense singular values."""

import numpy as np
import pytest

from tessera.operators.directions import main_directions
from tessera.plans import matrix
from tests.oracle import duck


def assert_directions(rows, cells, n=10):
    at_row = {i: k for k, i in enumerate(sorted({i for i, _, _ in cells}))}
    at_column = {j: k for k, j in enumerate(sorted({j for _, j, _ in cells}))}
    a = np.zeros((len(at_row), len(at_column)))
    for i, j, v in cells:
        a[at_row[i], at_column[j]] = v
    s = np.linalg.svd(a, compute_uv=False)
    s = s[:n][s[:n] > 1e-6 * s[0]]
    assert len(rows) == len(s) * len(at_column)
    w, found = np.full((len(at_column), len(s)), np.nan), np.zeros(len(s))
    for r in rows:
        w[at_column[r.idx], r.direction - 1] = r.weight
        found[r.direction - 1] = r.singular_value
    assert np.allclose(found, s, rtol=1e-6, atol=0)
    assert np.allclose(w.T @ w, np.eye(len(s)), atol=1e-6)
    assert np.linalg.norm(a.T @ (a @ w) - w * found ** 2, axis=0).max() <= 1e-6 * s[0] ** 2


@pytest.mark.parametrize("columns, rank", [(150, 150), (30, 4), (3, 3)])
def test_directions_equal_dense_ones(spark, columns, rank):
    rng = np.random.default_rng(columns)
    a = rng.integers(-5, 9, (200, rank)) @ (rng.integers(0, 3, (rank, columns)) if rank < columns else np.eye(rank, dtype=int))
    cells = [(i * 10 ** 12, 7 * j, int(v)) for (i, j), v in np.ndenumerate(a)]
    assert_directions(main_directions(spark.createDataFrame(cells, "i long, j long, v long")).collect(), cells)


def test_equal_singular_values(spark):
    cells = [(i, i, 5 if i < 4 else 1) for i in range(40)]
    assert_directions(main_directions(spark.createDataFrame(cells, "i long, j long, v long"), 4).collect(), cells, 4)


@pytest.mark.parametrize("cells", [[], [(1, 1, 0), (2, 5, 0)]])
def test_no_directions_without_values(spark, cells):
    assert main_directions(spark.createDataFrame(cells, "i long, j long, v long")).collect() == []


def test_job_over_tables(spark, sf001):
    con = duck(sf001)
    cells = con.execute(f"WITH {matrix.CURRENT_CTE} SELECT i, j, v FROM cur WHERE matrix = 'a'").fetchall()
    con.close()
    assert_directions(matrix.matrix_main_directions(spark, sf001).collect(), cells)
