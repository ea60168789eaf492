"""Text-file sources: lines of files and edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.edges import edge_dst, edge_src, is_edge


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, folder or glob; blank lines stay.

    Lines end at LF, CR or CRLF.  Output column: ``line``.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def edges_from_lines(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """Edges of edge-list lines: first piece source, second destination, rest ignored.

    A line without a space is not an edge and gives no row.  Pieces may be
    empty, so a double space gives an empty destination.
    """
    line = F.col(line_col)
    return lines.where(is_edge(line)).select(*keep, edge_src(line).alias("src"),
                                             edge_dst(line).alias("dst"))
