"""Ridge regression on a sparse matrix by conjugate gradients.

The matrix is multiplied by a vector over its columns and its transpose by the
result, once per step; the product of the two is never formed.  Cells stay in
memory by row.  While the vector over the columns is small enough for Spark to
copy it to all tasks, a step shuffles only one partial sum per task and column.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from tessera.session import shuffle_partitions, stored


def ridge_weights(cells: DataFrame, targets: DataFrame, penalty: float = 1.0, tol: float = 1e-7,
                  max_steps: int = 10_000) -> DataFrame:
    """``idx, weight``: the minimum of ``|u - A z|^2 + penalty |z|^2`` over the rows that have a target.

    ``cells`` are ``i, j, v`` without repeats, ``targets`` are ``idx, v`` (a row
    of the matrix and its u).  Columns without a cell in those rows have no
    weight.  The search ends when no weight can be off by more than ``tol``
    times the largest: the error is at most the length of the residual over
    ``penalty``, the smallest eigenvalue there can be.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    u = targets.select(F.col("idx").alias("i"), F.col("v").cast("double").alias("u"))
    known = stored(cells.select("i", "j", F.col("v").cast("double").alias("v")).join(u, "i"), "ridge-cells")
    rows = (known.select("i", "j", "v").repartition(shuffle_partitions(cells.sparkSession), "i")
            .persist(StorageLevel.MEMORY_AND_DISK))

    def with_product(state: DataFrame) -> DataFrame:
        """``state`` with ``w``: the normal matrix times ``g``."""
        over_rows = rows.join(state.select("j", "g"), "j").groupBy("i").agg(F.sum(F.col("v") * F.col("g")).alias("t"))
        back = rows.join(over_rows, "i").groupBy("j").agg(F.sum(F.col("v") * F.col("t")).alias("q"))
        return stored(state.join(back, "j").withColumn("w", F.col("q") + penalty * F.col("g")).drop("q"), "ridge-state")

    # x weights, r residual, g the residual scaled by the diagonal d, p and s the direction and its product.
    start = known.groupBy("j").agg(F.sum(F.col("v") * F.col("u")).alias("r"),
                                   (F.sum(F.col("v") * F.col("v")) + penalty).alias("d"))
    zero = F.lit(0.0)
    state = with_product(start.select("j", "d", zero.alias("x"), "r", (F.col("r") / F.col("d")).alias("g"),
                                      zero.alias("p"), zero.alias("s")))
    alpha = before = math.inf
    for _ in range(max_steps):
        gamma, delta, residual, largest = state.agg(
            F.sum(F.col("r") * F.col("g")), F.sum(F.col("w") * F.col("g")), F.sqrt(F.sum(F.col("r") * F.col("r"))),
            F.max(F.abs("x"))).first()
        if not residual or residual <= tol * penalty * largest:
            rows.unpersist()
            return state.select(F.col("j").alias("idx"), F.col("x").alias("weight"))
        beta = gamma / before
        alpha, before = gamma / (delta - beta * gamma / alpha), gamma
        turned = state.select("j", "d", "x", "r", (F.col("g") + beta * F.col("p")).alias("p"),
                              (F.col("w") + beta * F.col("s")).alias("s"))
        moved = turned.select("j", "d", (F.col("x") + alpha * F.col("p")).alias("x"),
                              (F.col("r") - alpha * F.col("s")).alias("r"), "p", "s")
        state = with_product(moved.withColumn("g", F.col("r") / F.col("d")))
    rows.unpersist()
    raise RuntimeError(f"weights are not exact to {tol} after {max_steps} steps")
