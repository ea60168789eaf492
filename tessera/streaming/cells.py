"""Streaming upsert of matrix cell writes into a current-value table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.jobs import current_matrix_cells, update_matrix_cells_table
from tessera.streaming.common import parquet_stream

CELLS_SCHEMA = "matrix string, i long, j long, v long, written_at timestamp"


def start_matrix_cells_upsert_stream(spark: SparkSession, source: str, catalog: DataFrame, table: str,
                                     quarantine: str, checkpoint: str,
                                     available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Apply each micro-batch of cell writes: newest ``written_at`` wins per cell, late older rows
    never overwrite newer ones, rows with invalid indices go to the quarantine."""
    cells = parquet_stream(spark, source, CELLS_SCHEMA, files_per_trigger)
    catalog = catalog.cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        update_matrix_cells_table(batch.sparkSession, batch, catalog, table, quarantine)

    writer = cells.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current_cells(spark: SparkSession, table: str) -> DataFrame:
    return current_matrix_cells(spark, table)
