"""Streaming jobs over edge-list lines (``path, line_no, line, arrived_at``) arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.edges import edge_dst, edge_src, is_edge
from tessera.sources.sinks import newest_groups, path_exists, upsert_groups
from tessera.streaming.common import (append_new, parquet_stream, read_appended, read_upsert_table,
                                      upsert_sink)

EDGE_LINES_SCHEMA = "path string, line_no long, line string, arrived_at timestamp"
EDGES_SCHEMA = "path string, line_no long, src string, dst string, arrived_at timestamp"
BAD_LINES_SCHEMA = "path string, line_no long, line string, arrived_at timestamp"


def crawl_date(path_col: str = "path"):
    """The ``YYYY-MM-DD`` folder name in a path, as a date; NULL where there is none."""
    return F.try_to_date(F.regexp_extract(path_col, r"(^|/)(\d{4}-\d{2}-\d{2})(/|$)", 2), "yyyy-MM-dd")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_edge_ingest_stream(spark: SparkSession, source: str, table: str, quarantine: str,
                             checkpoint: str, available_now: bool = True,
                             files_per_trigger: int = 1000) -> StreamingQuery:
    """Edges of new lines into ``table``, other lines into ``quarantine``.

    A line read again is not written again, and a line counts however late it arrives.
    """
    lines = parquet_stream(spark, source, EDGE_LINES_SCHEMA, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(is_edge("line")).select(
            "path", "line_no", edge_src("line").alias("src"), edge_dst("line").alias("dst"), "arrived_at")
        append_new(good, batch_id, table, ["path", "line_no"], "arrived_at")
        append_new(batch.where(~is_edge("line")), batch_id, quarantine, ["path", "line_no"], "arrived_at")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_ingested_edges(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, EDGES_SCHEMA)


def start_in_degree_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Running in-degree per destination, every row counting (repeats included)."""
    lines = parquet_stream(spark, source, EDGE_LINES_SCHEMA, files_per_trigger)
    degrees = (lines.where(is_edge("line")).select(edge_dst("line").alias("dst"))
               .groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree")))
    writer = (degrees.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_sink(table)))
    return _trigger(writer, available_now).start()


def read_in_degrees(spark: SparkSession, table: str) -> DataFrame:
    return read_upsert_table(spark, table, ["dst"]).select("dst", "in_degree")


def start_daily_edge_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                   available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """Edges and rows per crawl day; a late file updates its own day however late it is.

    The state is one row per crawl day, so no watermark is needed to bound it.
    """
    lines = parquet_stream(spark, source, EDGE_LINES_SCHEMA, files_per_trigger)
    daily = (lines.select(crawl_date().alias("crawl_date"), is_edge("line").cast("long").alias("e"))
             .groupBy("crawl_date").agg(F.sum("e").alias("n_edges"), F.count(F.lit(1)).alias("n_rows")))
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_sink(table)))
    return _trigger(writer, available_now).start()


def read_daily_edge_counts(spark: SparkSession, table: str) -> DataFrame:
    return (read_upsert_table(spark, table, ["crawl_date"]).where(F.col("n_edges") > 0)
            .select("crawl_date", "n_edges", "n_rows"))


def joined_sessions(parts: DataFrame, max_gap_days: int) -> DataFrame:
    """``parts`` (``src, first_date, last_date, n_edges``) with those of one source joined that lie close together."""
    in_order = Window.partitionBy("src").orderBy("first_date", "last_date")
    before = F.max("last_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.date_diff("first_date", before) > max_gap_days, F.lit(True))
    return (parts.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_order))
            .groupBy("src", "session").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                                           F.sum("n_edges").alias("n_edges")).drop("session"))


def start_crawl_sessions_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_gap_days: int = 3,
                                available_now: bool = True, files_per_trigger: int = 1000) -> StreamingQuery:
    """The periods in which each source was crawled, by the crawl dates in the paths of its lines.

    Crawl dates at most ``max_gap_days`` apart share a session.  A late file may
    open a session, lengthen one or join two, however late it is.  Each
    micro-batch adds all sessions of the sources it holds as their newest
    version, built on those of earlier micro-batches only, so that a replayed
    one counts nothing twice.
    """
    lines = parquet_stream(spark, source, EDGE_LINES_SCHEMA, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per source and day: no source has more of them than there are days.
        parts = (batch.where(is_edge("line")).select(edge_src("line").alias("src"), crawl_date().alias("first_date"))
                 .where("first_date IS NOT NULL").groupBy("src", "first_date").agg(F.count(F.lit(1)).alias("n_edges"))
                 .select("src", "first_date", F.col("first_date").alias("last_date"), "n_edges"))
        if path_exists(batch.sparkSession, table):
            earlier = batch.sparkSession.read.parquet(table).where(F.col("_epoch") < batch_id)
            known = newest_groups(earlier.join(parts.select("src").distinct(), "src", "left_semi"),
                                  ["src"], "_epoch", ["src", "first_date"]).drop("_epoch")
            parts = parts.unionByName(known)
        upsert_groups(joined_sessions(parts, max_gap_days).withColumn("_epoch", F.lit(batch_id).cast("long")), table)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_crawl_sessions(spark: SparkSession, table: str) -> DataFrame:
    return (newest_groups(spark.read.parquet(table), ["src"], "_epoch", ["src", "first_date"])
            .select("src", "first_date", "last_date", "n_edges"))
