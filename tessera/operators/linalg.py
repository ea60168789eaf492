"""Sparse and dense integer matrix operators.

Matrices are coordinate cells ``i, j, v`` (BIGINT); vectors are ``idx, v``.
A product is one equi-join feeding a partial aggregate, so the partial
products are never stored.  Joins on a column index can be badly skewed (one
column may hold a large share of a matrix), so the shuffle joins go through
``skew_safe_join``, which salts the hot keys over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.arrays import dot_product
from tessera.functions.hashing import md5_uniform
from tessera.session import shuffle_partitions, stored


# -- reading cells -------------------------------------------------------------

def latest_cells(cells: DataFrame, matrices: list[str] | None = None) -> DataFrame:
    """Per ``(matrix, i, j)`` the row with the greatest ``written_at``, NULL ``v`` included.

    Rows equal in ``(matrix, i, j, written_at)`` are copies, so any of them
    decides ties.  Both aggregates have a partial form and hash the keys, so
    re-sends and corrections collapse before the shuffle without a sort.
    """
    if matrices:
        cells = cells.where(F.col("matrix").isin(matrices))
    return (cells.groupBy("matrix", "i", "j")
            .agg(F.max_by("v", "written_at").alias("v"), F.max("written_at").alias("written_at")))


def index_in_bounds(catalog: DataFrame, i: str = "i", j: str = "j") -> Column:
    """Both indices non-negative and below the declared shape (NULL bounds nothing)."""
    return ((F.col(i) >= 0) & (F.col(j) >= 0)
            & (F.col("n_rows").isNull() | (F.col(i) < F.col("n_rows")))
            & (F.col("n_cols").isNull() | (F.col(j) < F.col("n_cols"))))


def shapes(catalog: DataFrame) -> DataFrame:
    """``matrix, n_rows, n_cols``: one row per catalogued matrix or vector."""
    return catalog.select("matrix", "n_rows", "n_cols")


def current_cells(cells: DataFrame, catalog: DataFrame, matrices: list[str] | None = None,
                  keep_absent: bool = False) -> DataFrame:
    """Current valid cells ``matrix, i, j, v, written_at``.

    Invalid indices are dropped before the aggregation (validity depends only
    on the cell's position); cells whose latest row has a NULL value are
    absent and dropped unless ``keep_absent``.  The catalog holds one row per
    matrix and is broadcast.
    """
    if matrices:
        cells = cells.where(F.col("matrix").isin(matrices))
    valid = (cells.join(F.broadcast(shapes(catalog)), "matrix")
             .where(index_in_bounds(catalog)).drop("n_rows", "n_cols"))
    latest = latest_cells(valid)
    return latest if keep_absent else latest.where(F.col("v").isNotNull())


def matrix(cells: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """The current valid cells ``i, j, v`` of one matrix."""
    return current_cells(cells, catalog, [name]).select("i", "j", "v")


def settled_entries(entries: DataFrame, name: str) -> DataFrame:
    """``idx, v`` of one vector where all rows of a position agree on a value."""
    value = F.min("v")
    return (entries.where(F.col("vector") == name).groupBy("idx")
            .agg(value.alias("v"), ((value == F.max("v")) & (F.count("v") == F.count(F.lit(1)))).alias("agreed"))
            .where("agreed").select("idx", "v"))


def vector_values(entries: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """Present entries ``idx, v`` of one vector.

    Exact repeats count once; a position with two different rows, a NULL
    value, or an index outside the declared length is absent (absent is 0).
    """
    length = shapes(catalog).where(F.col("matrix") == name).select(F.col("n_rows").alias("len"))
    return (settled_entries(entries, name).crossJoin(F.broadcast(length))
            .where((F.col("idx") >= 0) & (F.col("len").isNull() | (F.col("idx") < F.col("len"))))
            .select("idx", "v"))


def declared_shape(catalog: DataFrame, name: str) -> tuple[int | None, int | None]:
    """``(n_rows, n_cols)`` of one catalogued matrix or vector (a single-row lookup)."""
    row = catalog.where(F.col("matrix") == name).select("n_rows", "n_cols").first()
    if row is None:
        raise ValueError(f"matrix {name!r} is not in the catalog")
    return row["n_rows"], row["n_cols"]


# -- skew-aware join -------------------------------------------------------------

def hot_keys(df: DataFrame, key: str) -> list:
    """Keys holding more rows than one task's fair share of ``df``.

    A key is hot when it has more than total / (4 x shuffle partitions) rows.
    So there are never more than 4 x shuffle partitions of them.
    """
    parts = shuffle_partitions(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(total / (4 * parts), 1)
    hot = [r[key] for r in counts.where(F.col("_n") > threshold).collect()]
    counts.unpersist()
    return hot


def skew_safe_join(big: DataFrame, other: DataFrame, big_key: str, other_key: str,
                   how: str = "inner", salts: int | None = None,
                   hot: list | None = None) -> DataFrame:
    """Equi-join ``big`` with ``other`` where some keys of ``big`` are very frequent.

    Rows of ``big`` with a hot key get a salt from a hash of the row, the
    matching rows of ``other`` are copied once per salt, and the join runs on
    ``(key, salt)``; other keys join as usual.  No row is dropped or capped,
    and the result does not depend on which keys are found hot.
    """
    if hot is None:  # the keys are counted and then joined: compute the rows only once
        big = stored(big, "join-rows")
        hot = hot_keys(big, big_key)
    if not hot:
        return big.join(other, big[big_key] == other[other_key], how)
    n = salts or shuffle_partitions(big.sparkSession)
    # A NULL key is not hot; it stays with the others, so that an outer join keeps its row.
    is_hot_big = F.coalesce(F.col(big_key).isin(hot), F.lit(False))
    is_hot_other = F.coalesce(F.col(other_key).isin(hot), F.lit(False))
    other = stored(other, "join-rows")
    big_hot = big.where(is_hot_big).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(n)))
    other_hot = other.where(is_hot_other).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    hot_part = big_hot.join(other_hot, (big_hot[big_key] == other_hot[other_key])
                            & (big_hot["_salt"] == other_hot["_salt"]), how).drop("_salt")
    big_cold = big.where(~is_hot_big)
    other_cold = other.where(~is_hot_other)
    cold_part = big_cold.join(other_cold, big_cold[big_key] == other_cold[other_key], how)
    return hot_part.unionByName(cold_part)


# -- products ------------------------------------------------------------------

def matvec(cells: DataFrame, vector: DataFrame, skew_safe: bool = True) -> DataFrame:
    """``idx = i, v = sum_j M[i, j] * x[j]`` for every row with at least one cell.

    The vector is joined, not copied to every task, so it may be as long as
    the matrix is wide.  Missing vector entries count as 0.
    """
    x = vector.select(F.col("idx").alias("x_idx"), F.col("v").alias("x"))
    m = cells.select("i", "j", "v")
    joined = (skew_safe_join(m, x, "j", "x_idx", "left") if skew_safe
              else m.join(x, m["j"] == x["x_idx"], "left"))
    return (joined.groupBy(F.col("i").alias("idx"))
            .agg(F.sum(F.col("v") * F.coalesce(F.col("x"), F.lit(0))).alias("v")))


def matmul(a: DataFrame, b: DataFrame, skew_safe: bool = True) -> DataFrame:
    """``(A B)[i, k] = sum_j A[i, j] * B[j, k]``; a cell exists when some ``j`` pairs two cells."""
    left = a.select("i", F.col("j").alias("aj"), F.col("v").alias("av"))
    right = b.select(F.col("i").alias("bi"), F.col("j").alias("k"), F.col("v").alias("bv"))
    joined = (skew_safe_join(left, right, "aj", "bi") if skew_safe
              else left.join(right, left["aj"] == right["bi"]))
    return joined.groupBy("i", "k").agg(F.sum(F.col("av") * F.col("bv")).alias("v"))


def matmul_partial_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """Number of partial products: pairs of cells ``A[i, j], B[j, k]`` sharing ``j``.

    Counted per ``j`` as (cells of A in column j) x (cells of B in row j), so
    the pairs are never formed.
    """
    ca = a.groupBy(F.col("j").alias("key")).agg(F.count(F.lit(1)).alias("na"))
    cb = b.groupBy(F.col("i").alias("key")).agg(F.count(F.lit(1)).alias("nb"))
    return ca.join(cb, "key").agg(F.coalesce(F.sum(F.col("na") * F.col("nb")), F.lit(0))
                                  .cast("long").alias("n_rows"))


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def gram(a: DataFrame) -> DataFrame:
    """``A^T A``: for each column pair, the sum over shared rows of the products."""
    left = a.select("i", F.col("j").alias("j1"), F.col("v").alias("v1"))
    right = a.select(F.col("i").alias("ri"), F.col("j").alias("j2"), F.col("v").alias("v2"))
    return (left.join(right, left["i"] == right["ri"])
            .groupBy("j1", "j2").agg(F.sum(F.col("v1") * F.col("v2")).alias("v")))


def matrix_power(c: DataFrame, power: int) -> DataFrame:
    """``C^power`` by repeated squaring; cell existence follows product chains."""
    result, base, p = None, c.select("i", "j", "v"), power
    while p > 0:
        if p & 1:
            result = base if result is None else matmul(result, base, skew_safe=False).select(
                "i", F.col("k").alias("j"), "v").checkpoint()
        p >>= 1
        if p:
            base = matmul(base, base, skew_safe=False).select(
                "i", F.col("k").alias("j"), "v").checkpoint()
    return result.select("i", F.col("j").alias("k"), "v")


def power_iteration(c: DataFrame, size: int, iterations: int = 50) -> DataFrame:
    """``u <- C u / sum(C u)`` from the all-ones vector; stops early if the sum is 0."""
    spark = c.sparkSession
    m = c.select("i", "j", F.col("v").cast("double").alias("v")).checkpoint()
    u = spark.range(size).select(F.col("id").alias("idx"), F.lit(1.0).alias("u")).checkpoint()
    for _ in range(iterations):
        w = (m.join(u, m["j"] == u["idx"]).groupBy("i").agg(F.sum(F.col("v") * F.col("u")).alias("w")))
        total = w.agg(F.sum("w")).first()[0]
        if not total:
            break
        u = (spark.range(size).select(F.col("id").alias("idx"))
             .join(w, F.col("idx") == F.col("i"), "left")
             .select("idx", (F.coalesce("w", F.lit(0.0)) / F.lit(total)).alias("u")).checkpoint())
    return u.select("idx", F.col("u").alias("v"))


# -- shapes ----------------------------------------------------------------------

def dense_to_cells(dense: DataFrame) -> DataFrame:
    """One cell per entry, zeros and NULL entries included; identical rows count once."""
    return (dense.select("i", "vals").distinct().where(F.col("vals").isNotNull())
            .select("i", F.posexplode("vals").alias("j", "v"))
            .select("i", F.col("j").cast("long").alias("j"), "v"))


def cells_to_dense(cells: DataFrame, n_rows: int, n_cols: int) -> DataFrame:
    """Rows ``0..n_rows-1`` as arrays of ``n_cols`` entries; absent cells are 0.

    Each row's present cells are gathered into a map (at most ``n_cols``
    entries, the declared width) and laid out by position.
    """
    spark = cells.sparkSession
    per_row = cells.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("m"))
    rows = spark.range(n_rows).select(F.col("id").alias("i"))
    positions = F.sequence(F.lit(0).cast("long"), F.lit(n_cols - 1).cast("long"))
    return (rows.join(per_row, "i", "left")
            .select("i", F.transform(positions, lambda p: F.coalesce(
                F.element_at(F.col("m"), p), F.lit(0).cast("long"))).alias("vals")))


def dense_vector(vector: DataFrame, length: int) -> DataFrame:
    """One row holding the vector as an array of ``length`` entries (absent entries 0)."""
    spark = vector.sparkSession
    m = vector.agg(F.map_from_entries(F.collect_list(F.struct("idx", "v"))).alias("m"))
    positions = F.sequence(F.lit(0).cast("long"), F.lit(length - 1).cast("long"))
    return m.select(F.transform(positions, lambda p: F.coalesce(
        F.element_at(F.col("m"), p), F.lit(0).cast("long"))).alias("w"))


def matvec_dense(dense: DataFrame, w_row: DataFrame) -> DataFrame:
    """One dot product per dense row against a one-row vector; no shuffle of the matrix."""
    return (dense.crossJoin(F.broadcast(w_row))
            .select(F.col("i").alias("idx"), dot_product("vals", "w").alias("v")))


# -- random inputs ---------------------------------------------------------------

def random_matrix(spark, rows: int, cols: int, high: int = 5, seed: int = 123, tag: str = "M") -> DataFrame:
    """Seeded uniform integers in ``[0, high)``, one cell per position, zeros included."""
    ids = spark.range(rows * cols)
    return (ids.select(F.expr(f"id div {int(cols)}").alias("i"),  # whole-number division, exact for every id
                       F.pmod(F.col("id"), F.lit(cols)).alias("j"))
            .select("i", "j", md5_uniform(seed, tag, "i", "j", high=high).alias("v")))


def random_matvec(spark, n: int, high: int = 5, seed: int = 123) -> DataFrame:
    """``M V`` for the seeded random ``n x n`` matrix and ``n``-vector, without materialising V.

    ``V[j]`` is a pure function of ``j``, so each cell computes its own
    vector entry and no join is needed; the only shuffle is the partially
    aggregated sum per row.
    """
    cells = random_matrix(spark, n, n, high, seed, "M")
    x = md5_uniform(seed, "V", "j", high=high)
    return cells.groupBy(F.col("i").alias("idx")).agg(F.sum(F.col("v") * x).alias("v"))


def random_vector(spark, n: int, high: int = 5, seed: int = 123, tag: str = "V") -> DataFrame:
    return spark.range(n).select(F.col("id").alias("idx")).select(
        "idx", md5_uniform(seed, tag, "idx", high=high).alias("v"))


def compare_products(actual: DataFrame, expected: DataFrame, key: str = "idx") -> DataFrame:
    """Both products side by side with ``matches``: equal, or both missing or NULL."""
    a = actual.select(F.col(key), F.col("v").alias("actual"))
    e = expected.select(F.col(key), F.col("v").alias("expected"))
    return (a.join(e, key, "full")
            .select(key, "actual", "expected", F.col("actual").eqNullSafe(F.col("expected")).alias("matches")))
