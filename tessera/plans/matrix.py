"""Matrix jobs over ``matrix_cells``, ``dense_rows``, ``vector_entries`` and ``matrix_catalog``.

Current cells: per ``(matrix, i, j)`` the row with the latest ``written_at``;
a NULL value there means the cell is absent; indices outside the declared
shape are invalid and ignored; absent cells are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import linalg as L
from tessera.operators import quality as Q
from tessera.operators.directions import main_directions
from tessera.operators.regression import ridge_weights
from tessera.sources.tables import read_table


def _cells(spark, tables_dir):
    return read_table(spark, tables_dir, "matrix_cells")


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "matrix_catalog")


def _matrix(spark, tables_dir, name):
    return L.matrix(_cells(spark, tables_dir), _catalog(spark, tables_dir), name)


def _vector(spark, tables_dir, name):
    return L.vector_values(read_table(spark, tables_dir, "vector_entries"), _catalog(spark, tables_dir), name)


# DuckDB spelling of current cells and present vector entries, shared by the checks.
CURRENT_CTE = """valid AS (
  SELECT c.matrix, c.i, c.j, c.v, c.written_at FROM matrix_cells c JOIN matrix_catalog k USING (matrix)
  WHERE c.i >= 0 AND c.j >= 0 AND (k.n_rows IS NULL OR c.i < k.n_rows)
    AND (k.n_cols IS NULL OR c.j < k.n_cols)),
latest AS (SELECT DISTINCT matrix, i, j, v, written_at FROM valid
           QUALIFY written_at = max(written_at) OVER (PARTITION BY matrix, i, j)),
cur AS (SELECT * FROM latest WHERE v IS NOT NULL),
vec AS (
  SELECT d.vector, d.idx, any_value(d.v) AS v
  FROM (SELECT DISTINCT vector, idx, v FROM vector_entries) d
  JOIN matrix_catalog k ON k.matrix = d.vector
  WHERE d.idx >= 0 AND (k.n_rows IS NULL OR d.idx < k.n_rows)
  GROUP BY d.vector, d.idx HAVING count(*) = 1 AND count(d.v) = 1)"""


def matrix_cells_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every valid, present cell."""
    return L.current_cells(_cells(spark, tables_dir), _catalog(spark, tables_dir))


MATRIX_CELLS_LATEST_SQL = f"WITH {CURRENT_CTE} SELECT matrix, i, j, v, written_at FROM cur"


def matrix_cells_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = Q.classify_matrix_cells(_cells(spark, tables_dir), _catalog(spark, tables_dir))
    return classified.groupBy("matrix", "status").agg(F.sum("n_rows").alias("n_rows"))


MATRIX_CELLS_VALIDATION_SQL = """
WITH d AS (SELECT matrix, i, j, written_at, any_value(v) AS v, count(*) AS n
           FROM matrix_cells GROUP BY matrix, i, j, written_at),
s AS (SELECT d.*, CASE
        WHEN k.matrix IS NULL OR d.i < 0 OR d.j < 0 OR (k.n_rows IS NOT NULL AND d.i >= k.n_rows)
             OR (k.n_cols IS NOT NULL AND d.j >= k.n_cols) THEN 'bad_index'
        WHEN d.written_at < max(d.written_at) OVER (PARTITION BY d.matrix, d.i, d.j) THEN 'superseded'
        WHEN d.v IS NULL THEN 'null_value' ELSE 'ok' END AS status
      FROM d LEFT JOIN matrix_catalog k USING (matrix))
SELECT matrix, status, CAST(sum(n) AS BIGINT) AS n_rows FROM s GROUP BY matrix, status
"""


def column_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current cells of column 0 of matrix a."""
    cells = _cells(spark, tables_dir).where(F.col("j") == 0)
    return L.current_cells(cells, _catalog(spark, tables_dir), ["a"]).select("i", "v")


COLUMN_CELLS_SQL = f"WITH {CURRENT_CTE} SELECT i, v FROM cur WHERE matrix = 'a' AND j = 0"


def matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.transpose(_matrix(spark, tables_dir, "b"))


MATRIX_TRANSPOSE_SQL = f"WITH {CURRENT_CTE} SELECT j AS i, i AS j, v FROM cur WHERE matrix = 'b'"


def matrix_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matrix(spark, tables_dir, "a").groupBy("i").agg(
        F.sum("v").alias("row_sum"), F.count(F.lit(1)).alias("n_cells"))


MATRIX_ROW_SUMS_SQL = f"""WITH {CURRENT_CTE}
SELECT i, CAST(sum(v) AS BIGINT) AS row_sum, count(*) AS n_cells FROM cur WHERE matrix = 'a' GROUP BY i"""


def matrix_column_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matrix(spark, tables_dir, "a").groupBy("j").agg(
        F.sum("v").alias("col_sum"), F.count(F.lit(1)).alias("n_cells"))


MATRIX_COLUMN_SUMS_SQL = f"""WITH {CURRENT_CTE}
SELECT j, CAST(sum(v) AS BIGINT) AS col_sum, count(*) AS n_cells FROM cur WHERE matrix = 'a' GROUP BY j"""


def matrix_sparsity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zeros, distinct rows and columns, and the densest row and column per matrix."""
    nz = (L.current_cells(_cells(spark, tables_dir), _catalog(spark, tables_dir))
          .where(F.col("v") != 0).select("matrix", "i", "j"))
    per_row = nz.groupBy("matrix", "i").agg(F.count(F.lit(1)).alias("c")).groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("c").alias("max_row_nnz"), F.sum("c").alias("nnz"))
    per_col = nz.groupBy("matrix", "j").agg(F.count(F.lit(1)).alias("c")).groupBy("matrix").agg(
        F.count(F.lit(1)).alias("n_cols"), F.max("c").alias("max_col_nnz"))
    return per_row.join(per_col, "matrix").select(
        "matrix", F.col("nnz").cast("long").alias("nnz"), "n_rows", "n_cols", "max_row_nnz", "max_col_nnz")


MATRIX_SPARSITY_PROFILE_SQL = f"""WITH {CURRENT_CTE},
nz AS (SELECT matrix, i, j FROM cur WHERE v <> 0),
r AS (SELECT matrix, count(*) AS n_rows, max(c) AS max_row_nnz, CAST(sum(c) AS BIGINT) AS nnz
      FROM (SELECT matrix, i, count(*) AS c FROM nz GROUP BY ALL) GROUP BY matrix),
c AS (SELECT matrix, count(*) AS n_cols, max(c) AS max_col_nnz
      FROM (SELECT matrix, j, count(*) AS c FROM nz GROUP BY ALL) GROUP BY matrix)
SELECT matrix, nnz, n_rows, n_cols, max_row_nnz, max_col_nnz FROM r JOIN c USING (matrix)"""


def matrix_frobenius_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = L.current_cells(_cells(spark, tables_dir), _catalog(spark, tables_dir))
    return cells.groupBy("matrix").agg(
        F.sqrt(F.sum(F.col("v").cast("double") * F.col("v").cast("double"))).alias("norm"))


MATRIX_FROBENIUS_NORM_SQL = f"""WITH {CURRENT_CTE}
SELECT matrix, sqrt(sum(CAST(v AS DOUBLE) * CAST(v AS DOUBLE))) AS norm FROM cur GROUP BY matrix"""


def matvec_big_vector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a times x with the vector joined (not copied to every task); hot columns are salted."""
    return L.matvec(_matrix(spark, tables_dir, "a"), _vector(spark, tables_dir, "x"))


MATVEC_BIG_VECTOR_SQL = f"""WITH {CURRENT_CTE}
SELECT c.i AS idx, CAST(sum(c.v * coalesce(x.v, 0)) AS BIGINT) AS v
FROM cur c LEFT JOIN (SELECT idx, v FROM vec WHERE vector = 'x') x ON c.j = x.idx
WHERE c.matrix = 'a' GROUP BY c.i"""


def matvec_transpose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a transposed times u, a vector as long as a has rows; hot rows are salted."""
    u = L.settled_entries(read_table(spark, tables_dir, "row_vector_entries"), "u")
    return L.matvec(L.transpose(_matrix(spark, tables_dir, "a")), u)


MATVEC_TRANSPOSE_SQL = f"""WITH {CURRENT_CTE},
u AS (SELECT idx, min(v) AS v FROM row_vector_entries WHERE vector = 'u' GROUP BY idx
      HAVING min(v) = max(v) AND count(v) = count(*))
SELECT c.j AS idx, CAST(sum(c.v * coalesce(u.v, 0)) AS BIGINT) AS v
FROM cur c LEFT JOIN u ON c.i = u.idx WHERE c.matrix = 'a' GROUP BY c.j"""


def matvec_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """b times y in one pass: pair each cell with its vector entry, multiply, sum by row."""
    return L.matvec(_matrix(spark, tables_dir, "b"), _vector(spark, tables_dir, "y"), skew_safe=False)


MATVEC_CELLS_SQL = MATVEC_BIG_VECTOR_SQL.replace("'x'", "'y'").replace("'a'", "'b'")


def matmul_two_pass_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a times b: pair cells on the shared index, then sum the partial products per result cell."""
    return L.matmul(_matrix(spark, tables_dir, "a"), _matrix(spark, tables_dir, "b"))


MATMUL_SQL = f"""WITH {CURRENT_CTE}
SELECT a.i, b.j AS k, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM cur a JOIN cur b ON a.j = b.i WHERE a.matrix = 'a' AND b.matrix = 'b' GROUP BY a.i, b.j"""


def matmul_dense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product a times b laid out as dense rows of K entries (0 where no term)."""
    _, k = L.declared_shape(_catalog(spark, tables_dir), "b")
    product = matmul_two_pass_job(spark, tables_dir).select("i", F.col("k").alias("j"), "v")
    per_row = product.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("m"))
    positions = F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long"))
    return per_row.select("i", F.transform(positions, lambda p: F.coalesce(
        F.element_at("m", p), F.lit(0).cast("long"))).alias("vals"))


def matmul_pass_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records leaving the tagging pass and the pairing pass of the product a times b."""
    a = _matrix(spark, tables_dir, "a")
    b = _matrix(spark, tables_dir, "b")
    tagged = a.select("i").unionByName(b.select("i")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (tagged.select(F.lit("tagged_cells").alias("stage"), "n_rows")
            .unionByName(L.matmul_partial_count(a, b).select(F.lit("partials").alias("stage"), "n_rows")))


MATMUL_PASS_SIZES_SQL = f"""WITH {CURRENT_CTE}
SELECT 'tagged_cells' AS stage, count(*) AS n_rows FROM cur WHERE matrix IN ('a', 'b')
UNION ALL
SELECT 'partials', count(*) FROM cur a JOIN cur b ON a.j = b.i WHERE a.matrix = 'a' AND b.matrix = 'b'"""


def matmul_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(a b) c computed as a (b c): the fixed-size product b c is formed first,
    so the large matrix a is joined only once."""
    bc = L.matmul(_matrix(spark, tables_dir, "b"), _matrix(spark, tables_dir, "c"), skew_safe=False)
    return L.matmul(_matrix(spark, tables_dir, "a"), bc.select("i", F.col("k").alias("j"), "v"))


MATMUL_CHAIN_SQL = f"""WITH {CURRENT_CTE},
ab AS (SELECT a.i, b.j AS k, sum(a.v * b.v) AS v FROM cur a JOIN cur b ON a.j = b.i
       WHERE a.matrix = 'a' AND b.matrix = 'b' GROUP BY a.i, b.j)
SELECT ab.i, c.j AS k, CAST(sum(ab.v * c.v) AS BIGINT) AS v FROM ab JOIN cur c ON ab.k = c.i
WHERE c.matrix = 'c' GROUP BY ab.i, c.j"""


def matrix_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """c to the eighth power (three squarings)."""
    return L.matrix_power(_matrix(spark, tables_dir, "c"), 8)


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a transposed times a."""
    return L.gram(_matrix(spark, tables_dir, "a"))


GRAM_MATRIX_SQL = f"""WITH {CURRENT_CTE}
SELECT x.j AS j1, y.j AS j2, CAST(sum(x.v * y.v) AS BIGINT) AS v FROM cur x JOIN cur y ON x.i = y.i
WHERE x.matrix = 'a' AND y.matrix = 'a' GROUP BY x.j, y.j"""


def matvec_power_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    size, _ = L.declared_shape(_catalog(spark, tables_dir), "c")
    return L.power_iteration(_matrix(spark, tables_dir, "c"), size, 50)


def dense_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dense_to_cells(read_table(spark, tables_dir, "dense_rows"))


DENSE_TO_CELLS_SQL = """
SELECT i, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS j, unnest(vals) AS v
FROM (SELECT DISTINCT i, vals FROM dense_rows WHERE vals IS NOT NULL)
"""


def cells_to_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix b as dense rows of its declared shape."""
    n_rows, n_cols = L.declared_shape(_catalog(spark, tables_dir), "b")
    return L.cells_to_dense(_matrix(spark, tables_dir, "b"), n_rows, n_cols)


def dense_rows_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = Q.classify_dense_rows(read_table(spark, tables_dir, "dense_rows"), _catalog(spark, tables_dir))
    return classified.groupBy("status").agg(F.sum("n_rows").alias("n_rows"))


def vector_entries_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.classify_vector_positions(read_table(spark, tables_dir, "vector_entries"),
                                       _catalog(spark, tables_dir))


def _small_vector_inputs(spark, tables_dir):
    catalog = _catalog(spark, tables_dir)
    _, width = L.declared_shape(catalog, "d")
    length, _ = L.declared_shape(catalog, "w")
    if width != length:
        raise ValueError(f"vector w has {length} entries but rows of d have {width}")
    dense = read_table(spark, tables_dir, "dense_rows").where(F.col("matrix") == "d")
    w_row = L.dense_vector(_vector(spark, tables_dir, "w"), length)
    return catalog, dense, w_row, width


def rejected_dense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of d the small-vector product refuses, with the reason (for the quarantine)."""
    _, dense, _, width = _small_vector_inputs(spark, tables_dir)
    reason = F.when(F.col("vals").isNull(), "null_row").when(F.size("vals") != width, "ragged")
    return dense.select("matrix", "i", "vals", reason.alias("reason")).where(F.col("reason").isNotNull())


def matvec_small_vector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """d times w: w (64 entries, the declared width) is one broadcast row; no shuffle of d.

    Copies of a row are identical, so their products are too: repeats are
    removed after the dot products, and only ``(idx, v)`` pairs are shuffled.
    """
    _, dense, w_row, width = _small_vector_inputs(spark, tables_dir)
    accepted = dense.where(F.col("vals").isNotNull() & (F.size("vals") == width)).select("i", "vals")
    return L.matvec_dense(accepted, w_row).dropDuplicates(["idx"])


MATVEC_SMALL_VECTOR_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT DISTINCT i, vals FROM dense_rows WHERE matrix = 'd' AND vals IS NOT NULL AND len(vals) = 64),
e AS (SELECT i, generate_subscripts(vals, 1) - 1 AS k, unnest(vals) AS x FROM d)
SELECT e.i AS idx, CAST(CASE WHEN bool_or(e.x IS NULL) THEN NULL ELSE sum(e.x * coalesce(w.v, 0)) END AS BIGINT) AS v
FROM e LEFT JOIN (SELECT idx, v FROM vec WHERE vector = 'w') w ON e.k = w.idx GROUP BY e.i"""


def compare_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The small-vector product beside the same product summed cell by cell over every row."""
    actual = matvec_small_vector_job(spark, tables_dir)
    dense = read_table(spark, tables_dir, "dense_rows").where(F.col("matrix") == "d")
    rows = dense.where(F.col("vals").isNotNull()).select(F.col("i").alias("idx")).distinct()
    cells = L.dense_to_cells(dense).where(F.col("v").isNotNull())
    _small_vector_inputs(spark, tables_dir)  # w has one entry for each column of d, so every task can hold a copy
    sums = L.matvec(cells, F.broadcast(_vector(spark, tables_dir, "w")), skew_safe=False)
    expected = rows.join(sums, "idx", "left").select("idx", F.coalesce("v", F.lit(0).cast("long")).alias("v"))
    return L.compare_products(actual, expected)


COMPARE_PRODUCTS_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT DISTINCT i, vals FROM dense_rows WHERE matrix = 'd' AND vals IS NOT NULL),
e AS (SELECT i, generate_subscripts(vals, 1) - 1 AS k, unnest(vals) AS x FROM d),
w AS (SELECT idx, v FROM vec WHERE vector = 'w'),
act AS (SELECT e.i AS idx,
               CASE WHEN bool_or(e.x IS NULL) THEN NULL ELSE sum(e.x * coalesce(w.v, 0)) END AS v
        FROM e LEFT JOIN w ON e.k = w.idx WHERE e.i IN (SELECT i FROM d WHERE len(vals) = 64) GROUP BY e.i),
s AS (SELECT e.i, sum(CASE WHEN e.x IS NULL THEN 0 ELSE e.x * coalesce(w.v, 0) END) AS v
      FROM e LEFT JOIN w ON e.k = w.idx GROUP BY e.i),
exp AS (SELECT d.i AS idx, coalesce(s.v, 0) AS v FROM d LEFT JOIN s ON d.i = s.i)
SELECT coalesce(act.idx, exp.idx) AS idx, CAST(act.v AS BIGINT) AS actual, CAST(exp.v AS BIGINT) AS expected,
       act.v IS NOT DISTINCT FROM exp.v AS matches
FROM act FULL JOIN exp ON act.idx = exp.idx"""


def _declared(spark, tables_dir, name):
    return L.declared_shape(_catalog(spark, tables_dir), name)


def random_matrix_job(spark: SparkSession, tables_dir: str, rows: int | None = None,
                      cols: int | None = None, high: int = 5, seed: int = 123) -> DataFrame:
    """A seeded random matrix, by default of b's declared shape."""
    if rows is None or cols is None:
        n_rows, n_cols = _declared(spark, tables_dir, "b")
        rows, cols = rows or n_rows, cols or n_cols
    return L.random_matrix(spark, rows, cols, high, seed)


RANDOM_MATRIX_SQL = """
SELECT i, j, CAST(('0x' || substr(md5(concat_ws(':', 123, 'M', i, j)), 1, 8))::UBIGINT % 5 AS BIGINT) AS v
FROM (SELECT n_rows, n_cols FROM matrix_catalog WHERE matrix = 'b') s,
     LATERAL (SELECT range AS i FROM range(s.n_rows)) a, LATERAL (SELECT range AS j FROM range(s.n_cols)) b
"""


def random_vector_job(spark: SparkSession, tables_dir: str, n: int | None = None,
                      high: int = 5, seed: int = 123) -> DataFrame:
    """A seeded random vector, by default as long as x is declared."""
    if n is None:
        n, _ = _declared(spark, tables_dir, "x")
    return L.random_vector(spark, n, high, seed)


RANDOM_VECTOR_SQL = """
SELECT idx, CAST(('0x' || substr(md5(concat_ws(':', 123, 'V', idx)), 1, 8))::UBIGINT % 5 AS BIGINT) AS v
FROM (SELECT range AS idx FROM range((SELECT n_rows FROM matrix_catalog WHERE matrix = 'x')))
"""


def matvec_random_job(spark: SparkSession, tables_dir: str, n: int | None = None,
                      high: int = 5, seed: int = 123) -> DataFrame:
    """M times V for a seeded random N x N matrix and N-vector (N defaults to x's declared length)."""
    if n is None:
        n, _ = _declared(spark, tables_dir, "x")
    return L.random_matvec(spark, n, high, seed)


MATVEC_RANDOM_SQL = """
WITH n AS (SELECT n_rows AS n FROM matrix_catalog WHERE matrix = 'x'),
m AS (SELECT a.range AS i, b.range AS j,
             CAST(('0x' || substr(md5(concat_ws(':', 123, 'M', a.range, b.range)), 1, 8))::UBIGINT % 5 AS BIGINT) AS v
      FROM n, range(n.n) a, range(n.n) b),
x AS (SELECT range AS idx,
             CAST(('0x' || substr(md5(concat_ws(':', 123, 'V', range)), 1, 8))::UBIGINT % 5 AS BIGINT) AS v
      FROM n, range(n.n))
SELECT m.i AS idx, CAST(sum(m.v * x.v) AS BIGINT) AS v FROM m JOIN x ON m.j = x.idx GROUP BY m.i
"""


def matrix_factorization(spark: SparkSession, tables_dir: str, rank: int = 10, iterations: int = 15,
                         reg: float = 0.05, seed: int = 7) -> DataFrame:
    """Low-rank factors of the current cells of a, fitted by alternating least squares.

    Returns every current cell with the factors' estimate: ``i, j, v, estimate``.
    """
    from tessera.operators.factorize import factorize
    return factorize(_matrix(spark, tables_dir, "a"), rank, iterations, reg, seed)


def ridge_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weight per column of a, so that its rows predict the vector u."""
    u = L.settled_entries(read_table(spark, tables_dir, "row_vector_entries"), "u")
    return ridge_weights(_matrix(spark, tables_dir, "a"), u)


def matrix_main_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten main directions of a, which describe each of its rows by a few numbers."""
    return main_directions(_matrix(spark, tables_dir, "a"))
