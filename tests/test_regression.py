"""Ridge weights against a dense solution."""

import numpy as np
import pytest

from tessera.operators.regression import ridge_weights
from tessera.plans import matrix
from tests.oracle import duck


def dense_weights(cells, targets, penalty=1.0) -> dict[int, float]:
    cells = [(i, j, v) for i, j, v in cells if i in targets]
    rows, columns = sorted({i for i, _, _ in cells}), sorted({j for _, j, _ in cells})
    at_row, at_column = {i: k for k, i in enumerate(rows)}, {j: k for k, j in enumerate(columns)}
    a = np.zeros((len(rows), len(columns)))
    for i, j, v in cells:
        a[at_row[i], at_column[j]] = v
    u = np.array([targets[i] for i in rows], float)
    z = np.linalg.solve(a.T @ a + penalty * np.eye(len(columns)), a.T @ u)
    return dict(zip(columns, z.tolist()))


def assert_weights(rows, expected):
    found = {r.idx: r.weight for r in rows}
    largest = max(map(abs, expected.values()), default=0)
    assert found.keys() == expected.keys() and len(rows) == len(found)
    assert all(abs(found[j] - z) <= 1e-6 * largest for j, z in expected.items())


@pytest.mark.parametrize("penalty", [1.0, 0.01])
def test_weights_equal_a_dense_solution(spark, penalty):
    rng = np.random.default_rng(1)
    cells = [(i * 10 ** 12, j, int(rng.integers(-9, 99))) for i in range(60) for j in range(12)
             if j == 0 or rng.random() < 0.3]
    cells += [(5, 40, 0), (7, 41, 3), (8, 0, 2)]  # a column of zeros, a row without target
    targets = {i * 10 ** 12: int(rng.integers(-9, 13)) for i in range(60)} | {5: 1, 8: 4, 99: 5}
    rows = ridge_weights(spark.createDataFrame(cells, "i long, j long, v long"),
                         spark.createDataFrame(list(targets.items()), "idx long, v long"), penalty).collect()
    assert_weights(rows, dense_weights(cells, targets, penalty))


def test_no_targets_give_no_weights(spark):
    cells = spark.createDataFrame([(1, 1, 1)], "i long, j long, v long")
    assert ridge_weights(cells, spark.createDataFrame([], "idx long, v long")).collect() == []


def test_job_over_tables(spark, sf001):
    con = duck(sf001)
    cells = con.execute(f"WITH {matrix.CURRENT_CTE} SELECT i, j, v FROM cur WHERE matrix = 'a'").fetchall()
    targets = con.execute("""SELECT idx, min(v) FROM row_vector_entries WHERE vector = 'u' GROUP BY idx
                             HAVING min(v) = max(v) AND count(v) = count(*)""").fetchall()
    con.close()
    assert_weights(matrix.ridge_regression_job(spark, sf001).collect(), dense_weights(cells, dict(targets)))
