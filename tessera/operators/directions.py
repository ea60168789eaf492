"""Main directions of a sparse matrix: its leading right singular vectors.

They are the leading eigenvectors of the transpose times the matrix, a product
that is never formed.  A growing basis of vectors over the columns is multiplied
block by block, and the best directions within it are found from the inner
products of its vectors, a small table of bounded size.  Their errors are the
next block.  Once the basis is full, it is reduced to the best directions so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from tessera.session import shuffle_partitions, stored

BLOCK = 12  # vectors multiplied in one pass over the matrix
FULL = 96  # vectors in the basis before it is reduced


def _combined(basis: DataFrame, names: list[str], mixes: list[np.ndarray]) -> DataFrame:
    """``j`` and, for each name, an array per row: its ``q`` and ``h``, one after the other, times a mix."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            both = np.hstack([batch.column(c).flatten().to_numpy().reshape(n, -1) for c in (1, 2)])
            arrays = [batch.column(0)]
            for mix in mixes:
                ends = np.arange(n + 1, dtype=np.int32) * mix.shape[1]
                arrays.append(pa.ListArray.from_arrays(ends, (both @ mix).ravel()))
            yield pa.RecordBatch.from_arrays(arrays, ["j", *names])

    return basis.select("j", "q", "h").mapInArrow(combine, ", ".join(["j long", *(f"{n} array<double>" for n in names)]))


def _inner_products(basis: DataFrame, size: int) -> np.ndarray:
    """All inner products of the ``size`` vectors in ``q`` and the ``size`` in ``h``, summed by task first."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * size, 2 * size))
        for batch in batches:
            both = np.hstack([c.flatten().to_numpy().reshape(-1, size) for c in batch.columns])
            total += both.T @ both
        r, c = np.triu_indices(2 * size)
        yield pa.RecordBatch.from_arrays([pa.array(r * 2 * size + c), pa.array(total[r, c])], ["place", "value"])

    sums = (basis.select("q", "h").mapInArrow(multiply, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    flat = np.zeros(4 * size * size)
    flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    upper = flat.reshape(2 * size, 2 * size)
    return upper + np.triu(upper, 1).T


def _best_in_basis(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues within the basis, and the mixes of its vectors (as columns) that belong to them."""
    size = len(products) // 2
    inner, applied = products[:size, :size], products[:size, size:]
    length = np.sqrt(np.diag(inner))
    scale = np.divide(1, length, out=np.zeros(size), where=length > 0)
    spread, axes = np.linalg.eigh(inner * np.outer(scale, scale))
    new = spread > 1e-10  # vectors that the others already span add nothing
    upright = scale[:, None] * axes[:, new] / np.sqrt(spread[new])
    values, turn = np.linalg.eigh(upright.T @ ((applied + applied.T) / 2) @ upright)
    return values[::-1], (upright @ turn)[:, ::-1]


def main_directions(cells: DataFrame, n: int = 10, tol: float = 1e-7, max_steps: int = 1000) -> DataFrame:
    """``direction, idx, weight, singular_value`` for the ``n`` largest singular values of ``cells`` (``i, j, v``).

    Every column ``idx`` with a cell has a weight in each direction.  Directions
    have length 1 and stand upright on one another.  There are fewer than ``n``
    if fewer singular values exceed a millionth of the largest.  The search ends
    when the transpose times the matrix takes each direction to a multiple of
    itself, but for an error of at most ``tol`` times the largest eigenvalue.
    """
    if not 0 < n <= BLOCK:
        raise ValueError(f"n must be from 1 to {BLOCK}")
    rows = (cells.select("i", "j", F.col("v").cast("double").alias("v"))
            .repartition(shuffle_partitions(cells.sparkSession), "i").persist(StorageLevel.MEMORY_AND_DISK))

    def grown(basis: DataFrame, width: int) -> DataFrame:
        """``basis`` (j, q, h, g) with the ``width`` vectors of ``g`` added to ``q`` and their products to ``h``."""
        parts = range(width)
        over_rows = (rows.join(basis.select("j", *(F.get("g", F.lit(c)).alias(f"g{c}") for c in parts)), "j")
                     .groupBy("i").agg(*(F.sum(F.col("v") * F.col(f"g{c}")).alias(f"t{c}") for c in parts)))
        back = (rows.join(over_rows, "i").groupBy("j")
                .agg(F.array(*(F.sum(F.col("v") * F.col(f"t{c}")) for c in parts)).alias("p")))
        return stored(basis.join(back, "j").select("j", F.concat("q", "g").alias("q"), F.concat("h", "p").alias("h")),
                      "directions")

    none = F.array().cast("array<double>")
    random = F.array(*(F.xxhash64("j", F.lit(c)) / F.lit(2.0 ** 63) for c in range(BLOCK)))
    basis, size = grown(rows.select("j").distinct().select("j", none.alias("q"), none.alias("h"), random.alias("g")),
                        BLOCK), BLOCK
    try:
        for _ in range(max_steps):
            products = _inner_products(basis, size)
            values, mixes = _best_in_basis(products)
            largest = values[0] if len(values) else 0.0
            # The error of a direction x with value s: its product less s times x.
            errors = np.vstack([-mixes * values, mixes])[:, :BLOCK]
            between = errors.T @ products @ errors
            if np.all(np.diag(between)[:n] <= (tol * largest) ** 2):
                kept = int((values[:n] > 1e-12 * largest).sum()) if largest > 0 else 0
                found = _combined(basis, ["w"], [np.vstack([mixes[:, :kept], np.zeros((size, kept))])])
                singular = F.array(*map(F.lit, np.sqrt(values[:kept]).tolist())).cast("array<double>")
                return (found.select(F.col("j").alias("idx"), F.posexplode("w").alias("at", "weight"))
                        .select((F.col("at") + 1).alias("direction"), "idx", "weight",
                                F.get(singular, F.col("at")).alias("singular_value")))
            spread, axes = np.linalg.eigh(between)
            real = spread > (0.1 * tol * largest) ** 2
            added = errors @ (axes[:, real] / np.sqrt(spread[real]))
            kept = np.eye(size) if size + BLOCK <= FULL else mixes[:, :3 * BLOCK]
            zero = np.zeros_like(kept)
            basis = grown(_combined(basis, ["q", "h", "g"], [np.vstack([kept, zero]), np.vstack([zero, kept]), added]),
                          added.shape[1])
            size = kept.shape[1] + added.shape[1]
    finally:
        rows.unpersist()
    raise RuntimeError(f"directions are not exact to {tol} after {max_steps} steps")
