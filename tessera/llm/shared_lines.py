"""Removal of lines that many documents share, in DataFrame expressions only.

Lines are exploded with their position and reduced to a 128-bit hash of their
normalised form.  Hashes are counted over distinct documents; the positions
to drop come back per document, and the text is put together again from the
runs of lines between them.  Texts themselves are never grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import SPACES, ascii_lower, computed_once, settled


def line_key(line: Column) -> Column:
    """``line`` without ASCII white space at both ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def without_positions(lines: Column, dropped: Column) -> Column:
    """The array ``lines`` without the 0-based positions in the ascending array ``dropped``."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))

    def runs(x: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(x["ends"]) - 2), lambda i: F.slice(
            x["lines"], F.get(x["ends"], i) + 2, F.get(x["ends"], i + 1) - F.get(x["ends"], i) - 1)))

    return computed_once(F.struct(lines.alias("lines"), ends.alias("ends")), runs)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` plus ``n_lines``, ``n_dropped`` and ``kept_text``, one row per row.

    A normalised line of at least ``min_chars`` characters in at least
    ``min_docs`` documents stays only in the document with the largest id.
    A NULL text is one empty line.  Rows without an id are returned whole and
    not counted.  Equal rows are one document; rows that share an id but not
    the text are cleaned each by itself.  Columns of ``docs`` with the names of
    the new ones are replaced.
    """
    new = ["n_lines", "n_dropped", "kept_text"]
    docs = docs.drop(*(c for c in new if c not in (id_col, text_col)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    version = F.xxhash64(text)
    lines = settled(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), version.alias("version"), F.posexplode(F.split(text, "\n", -1)))
        .select("id", "version", "pos", line_key(F.col("col")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = settled(lines.select("h1", "h2", "id").distinct()
                     .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
                     .where(F.col("n") >= min_docs).select("h1", "h2", "keeper"))
    dropped = settled(lines.join(shared, ["h1", "h2"]).where("id <> keeper")
                      .groupBy("id", "version").agg(F.sort_array(F.collect_set("pos")).alias("positions")))
    joined = docs.alias("d").join(
        dropped.alias("x"), (F.col(f"d.{id_col}") == F.col("x.id")) & (F.xxhash64(
            F.coalesce(F.col(f"d.{text_col}"), F.lit(""))) == F.col("x.version")), "left")
    text = F.coalesce(F.col(f"d.{text_col}"), F.lit(""))
    lines_of = F.split(text, "\n", -1)
    positions = F.col("x.positions")
    return joined.select(
        "d.*", F.size(lines_of).cast("long").alias("n_lines"),
        F.when(positions.isNull(), 0).otherwise(F.size(positions)).cast("long").alias("n_dropped"),
        F.when(positions.isNull(), text)
        .otherwise(F.array_join(without_positions(lines_of, positions), "\n")).alias("kept_text"))
