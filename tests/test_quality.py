"""Statuses of dense rows and vector positions, on made-up tables with one row for every problem."""

from tessera.operators import quality as Q


def test_status_of_every_dense_row(spark):
    catalog = spark.createDataFrame([("d", "dense", None, 2)], "matrix string, kind string, n_rows long, n_cols long")
    rows = [("d", 0, [1, 2]), ("d", 0, [1, 2]), ("d", 0, [1, 2]), ("d", 1, None), ("d", 2, [1]), ("d", 3, [1, None]),
            ("d", 4, [1, 2])]
    found = Q.classify_dense_rows(spark.createDataFrame(rows, "matrix string, i long, vals array<long>"), catalog)
    got = {}
    for r in found.collect():
        got[r.status] = got.get(r.status, 0) + r.n_rows
    assert got == {"ok": 2, "repeat": 2, "null_row": 1, "ragged": 1, "null_element": 1}


def test_status_of_every_vector_position(spark):
    catalog = spark.createDataFrame([("w", "vector", 6, 1)], "matrix string, kind string, n_rows long, n_cols long")
    rows = [("w", 0, 5), ("w", 1, None), ("w", 2, 7), ("w", 2, 7), ("w", 3, 1), ("w", 3, 2), ("w", 5, 0), ("w", 9, 1)]
    found = Q.classify_vector_positions(spark.createDataFrame(rows, "vector string, idx long, v long"), catalog)
    assert {r.idx: r.status for r in found.collect()} == {
        1: "null", 2: "repeat", 3: "conflict", 4: "missing", 9: "out_of_range"}
