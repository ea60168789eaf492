"""Exact nearest neighbours by inner product, with a table of distances to pivots.

For every vector the distances to a few pivot vectors are stored once.  The
triangle inequality turns the largest difference to a query's own pivot
distances into a lower bound of their distance, and so into an upper bound of
their inner product.  Candidates are scored in the order of that bound until
none that is left can reach the query's current results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.common import settled
from tessera.session import scratch_path

STEP = 256  # candidates scored at once


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Every component as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, short rows filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def spread_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of ``sample``, each the farthest from those before it."""
    chosen = [0]
    gap = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


class Best:
    """The best candidates so far of one query: higher scores first, then smaller ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_rows(best: Best, query: np.ndarray, query_id: int, bound: np.ndarray,
                rows: np.ndarray, ids: np.ndarray) -> None:
    """Score ``rows`` in the order of ``bound`` until no row left can enter ``best``."""
    open_rows = np.flatnonzero((bound >= best.least()) & (ids != query_id))
    open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
    for start in range(0, len(open_rows), STEP):
        part = open_rows[start:start + STEP]
        if bound[part[0]] < best.least():
            break
        best.add(rows[part] @ query, ids[part])


def top_scores(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id",
               vector_col: str = "embedding", scale: int = 1024, n_pivots: int = 32,
               pivot_sample: int = 2000, block: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of every row that ``queries`` selects against all other rows.

    Returns ``query_id, rank, vec_id, score`` with ties to the smaller id.
    Components are compared as floor(scale * x), so scores are exact integers.
    A row whose id or vector is NULL, or whose vector has a NULL or non-finite
    component, takes no part; a shorter vector counts as filled up with zeros.
    Rows that share an id never match each other.  Pivots come from at most
    ``pivot_sample`` rows; queries are sent to the tasks in blocks of ``block``.
    """
    spark = vectors.sparkSession
    rows = settled(vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
                   .select(F.col(id_col).cast("long").alias("vec_id"),
                           whole_numbers(F.col(vector_col), scale).alias("v"), queries.alias("asks")))
    width = rows.agg(F.max(F.size("v"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score long"
    if width is None:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivot_sample).select("v").toArrow()["v"]
    pivots = spread_pivots(_matrix(sample.combine_chunks(), np.float64, width), n_pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), np.float64, width)
            far = np.stack([np.linalg.norm(v - p, axis=1) for p in pivots], axis=1)
            yield batch.append_column("far", pa.array(list(far), pa.list_(pa.float64())))

    table = settled(rows.mapInArrow(measure, "vec_id long, v array<long>, asks boolean, far array<double>"))

    def search(asked: list) -> DataFrame:
        sent = spark.sparkContext.broadcast(asked)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(k) for _ in sent.value]
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = batch.column("vec_id").to_numpy()
                v, far = _matrix(batch.column("v"), np.int64, width), _matrix(batch.column("far"), np.float64, len(pivots))
                norms = (v.astype(np.float64) ** 2).sum(axis=1)
                for mine, (query_id, query, query_far) in zip(best, sent.value):
                    near = np.abs(far - query_far).max(axis=1)
                    total = norms + (query.astype(np.float64) ** 2).sum()
                    # The slack covers the rounding of distances.
                    bound = (total - near ** 2) / 2 + 1 + 1e-9 * total
                    search_rows(mine, query, query_id, bound, v, ids)
            for mine, (query_id, _, _) in zip(best, sent.value):
                if len(mine.ids):
                    yield pa.RecordBatch.from_pydict({"query_id": np.full(len(mine.ids), query_id, np.int64),
                                                      "vec_id": mine.ids, "score": mine.scores})

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (table.select("vec_id", "v", "far").mapInArrow(find, "query_id long, vec_id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))

    path = scratch_path(spark, "top-scores")
    spark.createDataFrame([], schema).write.parquet(path)
    asked: list = []

    def flush() -> None:
        search(asked).write.mode("append").parquet(path)
        asked.clear()

    for row in table.where("asks").select("vec_id", "v", "far").toLocalIterator():
        asked.append((row.vec_id, np.array(row.v + [0] * (width - len(row.v)), np.int64), np.array(row.far)))
        if len(asked) == block:
            flush()
    if asked:
        flush()
    return spark.read.schema(schema).parquet(path)
