"""Low-rank matrix factorisation with Spark ML's distributed alternating least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.relational import row_index


def als_model(cells: DataFrame, rank: int = 10, iterations: int = 15, reg: float = 0.05, seed: int = 7):
    """Fit ``A ~ U V^T`` on the stored cells (zeros included as observed values).

    ALS needs 32-bit ids, so row ids (64-bit) are replaced by a gap-free
    index first; column indices are already small.  Returns the model and
    the row-id mapping.
    """
    from pyspark.ml.recommendation import ALS
    rows = row_index(cells.select("i").distinct(), ["i"], "r")
    data = (cells.join(rows, "i")
            .select(F.col("r").cast("int").alias("r"), F.col("j").cast("int").alias("c"),
                    F.col("v").cast("float").alias("rating"), "i", "j", "v"))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="r", itemCol="c", ratingCol="rating",
              seed=seed, nonnegative=False, checkpointInterval=5, coldStartStrategy="nan")
    return als.fit(data), data


def factorize(cells: DataFrame, rank: int = 10, iterations: int = 15, reg: float = 0.05,
              seed: int = 7) -> DataFrame:
    """Each stored cell ``i, j, v`` with the factorisation's ``estimate``."""
    model, data = als_model(cells, rank, iterations, reg, seed)
    return (model.transform(data)
            .select("i", "j", "v",
                    F.col("prediction").cast("double").alias("estimate")))
