"""Shared pieces of the streaming jobs: file sources, upserting sinks, run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tessera.sources.sinks import path_exists, read_upserted, upsert_groups


def parquet_stream(spark: SparkSession, path: str, schema: StructType | str,
                   files_per_trigger: int = 1000) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob), oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def upsert_sink(table_path: str):
    """A ``foreachBatch`` function that adds each micro-batch's rows as the newest of their keys."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_groups(batch.withColumn("_epoch", F.lit(batch_id).cast("long")), table_path)
    return write


def read_upsert_table(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """Per key the row of the latest micro-batch."""
    return read_upserted(spark, table_path, keys, "_epoch").drop("_epoch")


def append_new(batch: DataFrame, batch_id: int, table_path: str, keys: list[str], time_col: str) -> None:
    """Write the rows of a micro-batch that no other micro-batch has written, however late they come.

    Copies of a row share ``keys`` and ``time_col``, none of them NULL.  The
    table is split by the UTC day of ``time_col``, and only the days that the
    batch holds are searched for earlier copies.  A replayed batch overwrites
    its own folder.
    """
    spark = batch.sparkSession
    rows = (batch.dropDuplicates(keys)
            .withColumn("day", F.expr(f"unix_micros({time_col}) div 86400000000").cast("int")))
    if path_exists(spark, table_path):
        days = [r.day for r in rows.select("day").distinct().collect()]
        schema = StructType([*rows.schema.fields, StructField("epoch", LongType())])
        written = (spark.read.schema(schema).parquet(table_path)
                   .where((F.col("epoch") != batch_id) & F.col("day").isin(days)).select(*keys))
        rows = rows.join(written, keys, "left_anti")
    rows.write.mode("overwrite").partitionBy("day").parquet(f"{table_path}/epoch={batch_id}")


def read_appended(spark: SparkSession, table_path: str, schema: StructType | str) -> DataFrame:
    """The rows of a table written by ``append_new``."""
    return spark.read.schema(schema).parquet(table_path).drop("epoch", "day")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
