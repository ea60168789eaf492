"""A link graph on integer ids, and joins against it that no hub slows down."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.linalg import hot_keys
from tessera.session import shuffle_partitions, stored


def numbered(edges: DataFrame, **more: Column) -> tuple[DataFrame, DataFrame]:
    """Nodes ``id, node`` and links ``a, b, n``: each distinct edge on ids with its number of rows.

    ``more`` names further aggregates over the rows of an edge, kept with each link.

    Edges are read once.  Ids are unique, but not gap-free, and their order is as
    good as random: it follows a hash of the names.  Both tables are stored, so
    the ids stay as they are.
    """
    merged = stored(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), *(
        c.alias(name) for name, c in more.items())), "edges")
    names = (merged.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
             .sortWithinPartitions(F.xxhash64("node", F.lit(1))))
    ids = stored(names.select(F.monotonically_increasing_id().alias("id"), "node"), "nodes")
    links = stored(merged.join(ids.select(F.col("node").alias("src"), F.col("id").alias("a")), "src")
                   .join(ids.select(F.col("node").alias("dst"), F.col("id").alias("b")), "dst")
                   .select("a", "b", "n", *more), "links")
    return ids, links


@dataclass
class Anchored:
    """``rows`` kept in memory by ``key``, with the rows of very frequent keys spread over ``salts`` tasks."""

    rows: DataFrame
    key: str
    hot: list
    salts: int

    def join(self, values: DataFrame) -> DataFrame:
        """The rows with the row of ``values`` of equal ``key``; only ``values`` are moved."""
        if not self.hot:
            return self.rows.join(values, self.key)
        salt = F.when(F.col(self.key).isin(self.hot), F.sequence(F.lit(0), F.lit(self.salts - 1))).otherwise(
            F.array(F.lit(0)))
        return self.rows.join(values.withColumn("salt", F.explode(salt)), [self.key, "salt"]).drop("salt")

    def release(self) -> None:
        self.rows.unpersist()


def anchored(rows: DataFrame, key: str) -> Anchored:
    """Keep ``rows`` in memory for repeated joins on ``key``.

    A key with more rows than a task's fair share is spread over all tasks; there
    are never more than four such keys per shuffle partition.  The rows are kept in
    the order of the join, so that no join sorts them again.
    """
    hot, n = hot_keys(rows, key), shuffle_partitions(rows.sparkSession)
    places = [key]
    if hot:  # a salt that is the same everywhere would hide from Spark how the rows lie, and each join would move them
        salt = F.pmod(F.hash(*rows.columns), F.lit(n))
        rows, places = rows.withColumn("salt", F.when(F.col(key).isin(hot), salt).otherwise(0)), [key, "salt"]
    kept = rows.repartition(n, *places).sortWithinPartitions(*places).persist(StorageLevel.MEMORY_AND_DISK)
    return Anchored(kept, key, hot, n)
