"""Jobs that read inputs from paths and write their results: the command-line jobs.

Every job refuses to write into an existing output folder and checks all of
its output folders before writing anything.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.edges import is_edge
from tessera.functions.text import pair_line
from tessera.operators import graph as G
from tessera.operators import quality as Q
from tessera.operators import text as T
from tessera.operators.linalg import current_cells, random_matvec
from tessera.operators.relational import repartition_rows
from tessera.plans import graph as graph_plans
from tessera.plans import matrix as matrix_plans
from tessera.session import checkpoint_beside
from tessera.sources.sinks import (read_upserted, require_new, sink_text_lines, sink_text_pairs,
                                   upsert_groups, write_table)
from tessera.sources.tables import read_table
from tessera.sources.text import edges_from_lines, scan_text

STAGE_SUFFIXES = ("_flatMap", "_filter", "_map", "_reduceByKey")


def read_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Text lines of a folder of text files, or the ``line`` column of a Parquet table."""
    if input_path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(input_path).select("line")
    return scan_text(spark, input_path)


def run_word_count(spark: SparkSession, input_path: str, output_path: str,
                   partitions: int | None = None) -> DataFrame:
    """Count words and save ``('word', count)`` lines; optionally repartition the lines first."""
    require_new(spark, output_path)
    lines = read_lines(spark, input_path)
    if partitions:
        lines = repartition_rows(lines, partitions)
    counts = T.word_count(lines)
    sink_text_pairs(counts, output_path, "word", "count")
    return counts


def run_word_count_stages(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Word count that also saves every stage beside the output path.

    ``_flatMap`` holds every piece (empty ones too), ``_filter`` the tokens,
    ``_map`` one ``('token', 1)`` per token and ``_reduceByKey`` the counts.
    The pieces are persisted so the input is scanned once for all four.
    """
    targets = [output_path + s for s in STAGE_SUFFIXES]
    require_new(spark, *targets)
    pieces = T.tokenize(read_lines(spark, input_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sink_text_lines(pieces, targets[0], "word")
        words = T.drop_empty_tokens(pieces)
        sink_text_lines(words, targets[1], "word")
        sink_text_pairs(T.unit_pairs(words), targets[2], "word", "count")
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        sink_text_pairs(counts, targets[3], "word", "count")
    finally:
        pieces.unpersist()
    return counts


def run_pagerank(spark: SparkSession, input_path: str, output_path: str, steps: int = 11) -> DataFrame:
    """Undamped PageRank of edge-list text files, saved as ``('node', rank)`` lines."""
    require_new(spark, output_path)
    checkpoint_beside(spark, output_path)
    ranks = G.pagerank(edges_from_lines(scan_text(spark, input_path)), steps)
    sink_text_pairs(ranks, output_path, "node", "rank", float_value=True)
    return ranks


def run_matrix_job(spark: SparkSession, name: str, tables_dir: str, output_path: str) -> DataFrame:
    """Run one matrix job over a tables folder and save its rows as Parquet."""
    require_new(spark, output_path)
    job = getattr(matrix_plans, name)
    result = job(spark, tables_dir)
    write_table(result, output_path)
    return result


def run_matvec_small_vector(spark: SparkSession, tables_dir: str, output_path: str,
                            quarantine_path: str) -> DataFrame:
    """d times w, with the rejected dense rows and their reasons saved to a quarantine."""
    require_new(spark, output_path, quarantine_path)
    result = matrix_plans.matvec_small_vector_job(spark, tables_dir)
    write_table(matrix_plans.rejected_dense_rows(spark, tables_dir), quarantine_path)
    write_table(result, output_path)
    return result


def run_matvec_random(spark: SparkSession, n: int, output_path: str, high: int = 5,
                      seed: int = 123) -> DataFrame:
    """M times V for a seeded random N x N matrix, saved as Parquet."""
    require_new(spark, output_path)
    result = random_matvec(spark, n, high, seed)
    write_table(result, output_path)
    return result


def run_matmul_two_pass(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """a times b as cells, plus the same product as dense rows in ``<output>_dense``."""
    require_new(spark, output_path, output_path + "_dense")
    cells = matrix_plans.matmul_two_pass_job(spark, tables_dir)
    write_table(cells, output_path)
    write_table(matrix_plans.matmul_dense_rows(spark, tables_dir), output_path + "_dense")
    return cells


# -- validation jobs: good rows on, bad rows to a quarantine -----------------------

def run_edge_list_parse(spark: SparkSession, tables_dir: str, output_path: str,
                        quarantine_path: str) -> DataFrame:
    require_new(spark, output_path, quarantine_path)
    write_table(graph_plans.malformed_edge_lines(spark, tables_dir), quarantine_path)
    parsed = graph_plans.edge_list_parse(spark, tables_dir)
    write_table(parsed, output_path)
    return parsed


def run_edge_list_dedup(spark: SparkSession, tables_dir: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Write the edge table, every read line once, and the lines that are not edges to a quarantine."""
    require_new(spark, output_path, quarantine_path)
    lines = graph_plans.distinct_edge_lines(spark, tables_dir)
    write_table(lines.where(~is_edge("line")), quarantine_path)
    write_table(graph_plans.edge_list_dedup_job(spark, tables_dir), output_path)
    return spark.read.parquet(output_path)


def run_edge_line_validation(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    require_new(spark, quarantine_path)
    classified = graph_plans.classify_edge_lines(read_table(spark, tables_dir, "edge_lines"))
    write_table(classified.where(F.col("status") != "ok").select("path", "line_no", "line", "status"),
                quarantine_path)
    return graph_plans.edge_line_validation(spark, tables_dir)


def run_dense_rows_validation(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    require_new(spark, quarantine_path)
    classified = Q.classify_dense_rows(read_table(spark, tables_dir, "dense_rows"),
                                       read_table(spark, tables_dir, "matrix_catalog"))
    write_table(classified.where(F.col("status") != "ok"), quarantine_path)
    return classified.groupBy("status").agg(F.sum("n_rows").alias("n_rows"))


def run_matrix_cells_validation(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    require_new(spark, quarantine_path)
    classified = Q.classify_matrix_cells(read_table(spark, tables_dir, "matrix_cells"),
                                         read_table(spark, tables_dir, "matrix_catalog"))
    write_table(classified.where(F.col("status") != "ok"), quarantine_path)
    return classified.groupBy("matrix", "status").agg(F.sum("n_rows").alias("n_rows"))


def run_corpus_line_validation(spark: SparkSession, tables_dir: str, clean_path: str,
                               quarantine_path: str) -> DataFrame:
    """Write ok rows (one copy each) to a clean table and the rest, with status, to a quarantine."""
    require_new(spark, clean_path, quarantine_path)
    classified = Q.classify_corpus_lines(read_table(spark, tables_dir, "corpus_lines"),
                                         read_table(spark, tables_dir, "corpus_files"))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(classified.where(F.col("status") == "ok")
                    .select("path", "line_no", "line", "loaded_at"), clean_path)
        write_table(classified.where(F.col("status") != "ok"), quarantine_path)
        return classified.select("path", "line_no", "loaded_at", "n_copies", "status").checkpoint()
    finally:
        classified.unpersist()


# -- current-state tables ---------------------------------------------------------------

CELL = ["matrix", "i", "j"]


def update_corpus_table(spark: SparkSession, lines: DataFrame, table_path: str) -> None:
    """Upsert by path: a newer load of a file replaces all of its older rows."""
    upsert_groups(Q.latest_versions(lines), table_path)


def current_corpus_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest load of every file of a table kept by ``update_corpus_table``."""
    return read_upserted(spark, table_path, ["path"], "loaded_at", ["path", "line_no"])


def update_matrix_cells_table(spark: SparkSession, cells: DataFrame, catalog: DataFrame,
                              table_path: str, quarantine_path: str | None = None) -> None:
    """Upsert by ``(matrix, i, j)``; rows with invalid indices go to the quarantine.

    The table keeps the newest row of every valid cell, NULL values included,
    so a later NULL (a lost value) removes the cell from ``current_matrix_cells``
    and an older row arriving late never replaces a newer one.
    """
    if quarantine_path is not None:
        bad = Q.classify_matrix_cells(cells, catalog).where(F.col("status") == "bad_index")
        upsert_groups(bad, quarantine_path)
    upsert_groups(current_cells(cells, catalog, keep_absent=True), table_path)


def current_matrix_cells(spark: SparkSession, table_path: str) -> DataFrame:
    """Present cells of a table kept by ``update_matrix_cells_table``."""
    return (read_upserted(spark, table_path, CELL, "written_at").where(F.col("v").isNotNull())
            .select("matrix", "i", "j", "v", "written_at"))


def rejected_matrix_cells(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined rows of ``update_matrix_cells_table``, each write of a cell once."""
    return spark.read.parquet(quarantine_path).dropDuplicates([*CELL, "written_at"])
