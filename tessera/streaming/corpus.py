"""Streaming jobs over text lines (``path, line_no, line, loaded_at``) arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import tokens
from tessera.streaming.common import (append_new, parquet_stream, read_appended, read_upsert_table,
                                      run_available, upsert_sink)

LINES_SCHEMA = "path string, line_no long, line string, loaded_at timestamp"


def _start(df: DataFrame, write, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_word_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                            available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Running count per token; the table holds the current count of every token seen."""
    lines = parquet_stream(spark, source, LINES_SCHEMA, files_per_trigger)
    counts = (lines.select(F.explode(tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return _start(counts, upsert_sink(table), checkpoint, available_now)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_upsert_table(spark, table, ["word"]).select("word", "count")


def start_windowed_word_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                     available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Token counts per UTC hour of ``loaded_at``.

    A row updates its hour however late it comes, so the state keeps every hour.
    """
    lines = parquet_stream(spark, source, LINES_SCHEMA, files_per_trigger)
    counts = (lines.select(F.window("loaded_at", "1 hour").start.alias("window_start"),
                           F.explode(tokens("line")).alias("word"))
              .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count")))
    return _start(counts, upsert_sink(table), checkpoint, available_now)


def read_windowed_word_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_upsert_table(spark, table, ["window_start", "word"]).select("window_start", "word", "count")


def start_corpus_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Append each distinct ``(path, line_no, loaded_at)`` row once, also across restarts and however late."""
    lines = parquet_stream(spark, source, LINES_SCHEMA, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, batch_id, table, ["path", "line_no", "loaded_at"], "loaded_at")

    return _start(lines, write, checkpoint, available_now, "append")


def read_ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, LINES_SCHEMA)


def run(start, spark: SparkSession, source: str, table: str, checkpoint: str, **kw) -> None:
    """Run one of the ``start_*`` jobs over everything available now."""
    run_available(start(spark, source, table, checkpoint, available_now=True, **kw))
