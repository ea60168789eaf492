"""Parquet tables: one file or folder per table under a tables folder.

Each table is read with the columns the jobs use, so a projection reaches the
Parquet scan and only those columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the tables the jobs read.
TABLES = {
    "corpus_lines": ["path", "line_no", "line", "loaded_at"],
    "corpus_files": ["path", "collection", "lang", "topic", "created_at"],
    "edge_lines": ["path", "line_no", "line", "arrived_at"],
    "matrix_cells": ["matrix", "i", "j", "v", "written_at"],
    "dense_rows": ["matrix", "i", "vals"],
    "vector_entries": ["vector", "idx", "v"],
    "row_vector_entries": ["vector", "idx", "v"],
    "matrix_catalog": ["matrix", "kind", "n_rows", "n_cols", "note"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its known columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = TABLES.get(name)
    return df.select(*cols) if cols else df
