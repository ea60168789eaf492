"""Generic operators: gap-free row index and partition control."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.session import shuffle_partitions


def row_index(df: DataFrame, order_by: list[str], index_col: str = "idx",
              num_partitions: int | None = None) -> DataFrame:
    """Add a gap-free 0-based index in ascending order of ``order_by``.

    The rows are range-partitioned and sorted within each partition, each row
    takes its position inside its partition, and a partition's offset is the
    number of rows in all earlier partitions.  The partitioned rows are
    checkpointed so that the sampled range boundaries cannot move between the
    count and the numbering.  Only the per-partition counts (one row per
    partition) go through a single task.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    local = (ordered
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id()
                         - F.shiftleft(F.spark_partition_id().cast("long"), 33))
             .checkpoint())
    offsets = (local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(index_col, (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_pid", "_pos", "_off"))


def repartition_rows(df: DataFrame, n: int = 4) -> DataFrame:
    """Spread the same rows evenly over ``n`` partitions (round robin)."""
    return df.repartition(n)


def partition_count(df: DataFrame, n: int = 4) -> DataFrame:
    """One row: partitions of ``df`` as it is, partitions once spread over ``n``, and the rows in those."""
    spread = repartition_rows(df, n)
    before, after = (F.lit(d.rdd.getNumPartitions()) for d in (df, spread))
    return spread.agg(F.count(F.lit(1)).alias("n_lines")).select(
        before.alias("n_partitions_before"), after.alias("n_partitions_after"), "n_lines")
