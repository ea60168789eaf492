"""Row checks and current-state tables: classify rows, keep the good, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.functions.text import is_blank_unicode
from tessera.operators.linalg import index_in_bounds, shapes


def classify_matrix_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct cell row with ``n_rows`` (its copies) and its first status.

    bad_index: an index negative or beyond the declared shape; superseded: a
    later row exists for the same cell; null_value: ``v`` is NULL; else ok.
    """
    distinct_rows = (cells.groupBy("matrix", "i", "j", "written_at")
                     .agg(F.first("v").alias("v"), F.count(F.lit(1)).alias("copies")))
    latest = F.max("written_at").over(Window.partitionBy("matrix", "i", "j"))
    with_shape = distinct_rows.join(F.broadcast(shapes(catalog)), "matrix", "left")
    status = (F.when(~F.coalesce(index_in_bounds(catalog), F.lit(False)), "bad_index")
              .when(F.col("written_at") < latest, "superseded")
              .when(F.col("v").isNull(), "null_value")
              .otherwise("ok"))
    return with_shape.select("matrix", "i", "j", "v", "written_at", F.col("copies").alias("n_rows"),
                             status.alias("status"))


def classify_dense_rows(dense: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct dense row with its copies split by status.

    The first copy of a row takes null_row, ragged (length differs from the
    declared width), null_element or ok; further copies of an otherwise ok
    row are 'repeat', further copies of a bad row keep its status.
    Output: ``matrix, i, vals, status, n_rows``.
    """
    counted = (dense.groupBy("matrix", "i").agg(F.first("vals").alias("vals"),
                                                F.count(F.lit(1)).alias("copies"))
               .join(F.broadcast(shapes(catalog)), "matrix", "left"))
    first = (F.when(F.col("vals").isNull(), "null_row")
             .when(F.col("n_cols").isNull() | (F.size("vals") != F.col("n_cols")), "ragged")
             .when(F.exists("vals", lambda x: x.isNull()), "null_element")
             .otherwise("ok"))
    classified = counted.withColumn("first_status", first)
    return classified.select(
        "matrix", "i", "vals",
        F.explode(F.when(F.col("first_status") == "ok", F.array(
            F.struct(F.lit("ok").alias("status"), F.lit(1).cast("long").alias("n_rows")),
            F.struct(F.lit("repeat").alias("status"), (F.col("copies") - 1).alias("n_rows"))))
            .otherwise(F.array(F.struct(F.col("first_status").alias("status"),
                                        F.col("copies").alias("n_rows"))))).alias("s")
    ).select("matrix", "i", "vals", "s.status", "s.n_rows").where(F.col("n_rows") > 0)


def classify_vector_positions(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Vector positions that are not exactly one row with a value inside the declared length.

    Positions 0..n-1 of each catalogued vector plus any listed position; the
    first status that applies of missing, out_of_range, conflict, null, repeat.
    """
    spark = entries.sparkSession
    listed = (entries.groupBy("vector", "idx").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("least"), F.max("v").alias("most"),
        F.max(F.col("v").isNull().cast("int")).alias("has_null"))
        .join(F.broadcast(shapes(catalog).select(F.col("matrix").alias("vector"), "n_rows")),
              "vector", "left"))
    n_values = F.when(F.col("least").isNull(), 0).when(F.col("least") == F.col("most"), 1).otherwise(2)
    distinct_values = n_values + F.col("has_null")
    status = (F.when((F.col("idx") < 0) | (F.col("n_rows").isNotNull() & (F.col("idx") >= F.col("n_rows"))),
                     "out_of_range")
              .when(distinct_values >= 2, "conflict")
              .when(F.col("has_null") == 1, "null")
              .when(F.col("n") > 1, "repeat"))
    flagged = listed.select("vector", "idx", status.alias("status")).where(F.col("status").isNotNull())
    vectors = catalog.where(F.col("kind") == "vector").select("matrix", "n_rows").collect()
    expected = None
    for row in vectors:  # one row per catalogued vector
        if row["n_rows"] is None:
            continue
        rng = spark.range(row["n_rows"]).select(F.lit(row["matrix"]).alias("vector"), F.col("id").alias("idx"))
        expected = rng if expected is None else expected.unionByName(rng)
    if expected is None:
        return flagged
    missing = (expected.join(entries.select("vector", "idx").distinct(), ["vector", "idx"], "left_anti")
               .withColumn("status", F.lit("missing")))
    return flagged.unionByName(missing)


def latest_versions(lines: DataFrame) -> DataFrame:
    """Rows of each path's newest load (greatest ``loaded_at``), exact repeats once."""
    newest = lines.groupBy("path").agg(F.max("loaded_at").alias("loaded_at"))
    return (lines.join(newest, ["path", "loaded_at"], "left_semi")
            .dropDuplicates(["path", "line_no", "loaded_at"])
            .select("path", "line_no", "line", "loaded_at"))


def classify_corpus_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per distinct ``(path, line_no, loaded_at)`` with copies, line and status.

    superseded: the path has a later load; uncatalogued: no catalog row;
    blank: empty or only Unicode white space; else ok.
    """
    distinct_rows = (lines.groupBy("path", "line_no", "loaded_at")
                     .agg(F.first("line").alias("line"), F.count(F.lit(1)).alias("n_copies")))
    newest = lines.groupBy("path").agg(F.max("loaded_at").alias("newest"))
    catalogued = files.select("path", F.lit(True).alias("catalogued"))
    joined = distinct_rows.join(newest, "path").join(catalogued, "path", "left")
    status = (F.when(F.col("loaded_at") < F.col("newest"), "superseded")
              .when(F.col("catalogued").isNull(), "uncatalogued")
              .when(is_blank_unicode("line"), "blank")
              .otherwise("ok"))
    return joined.select("path", "line_no", "loaded_at", "line", "n_copies", status.alias("status"))


def version_changes(lines: DataFrame) -> DataFrame:
    """``path, loaded_at, line_no, change, old_line, new_line``: each load against the one before it.

    Every line is sent to its own load as the new line and to the next load as
    the old one, so loads meet by grouping and no load is joined with another.
    """
    in_order = Window.partitionBy("path").orderBy("loaded_at")
    loads = (lines.select("path", "loaded_at").distinct()
             .select("path", "loaded_at", F.lag("loaded_at").over(in_order).isNotNull().alias("follows"),
                     F.lead("loaded_at").over(in_order).alias("next")))
    as_new = F.when(F.col("follows"), F.struct(F.col("loaded_at").alias("at"), F.lit(True).alias("is_new")))
    as_old = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("at"), F.lit(False).alias("is_new")))
    sides = (lines.join(loads, ["path", "loaded_at"])
             .select("path", "line_no", "line", F.explode(F.array(as_new, as_old)).alias("side"))
             .where("side IS NOT NULL").select("path", F.col("side.at").alias("loaded_at"), "line_no", "line", "side.is_new"))
    is_new = F.col("is_new")
    both = sides.groupBy("path", "loaded_at", "line_no").agg(
        F.count_if(is_new).alias("n_new"), F.count_if(~is_new).alias("n_old"),
        F.max(F.when(~is_new, F.col("line"))).alias("old_line"), F.max(F.when(is_new, F.col("line"))).alias("new_line"))
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    return (both.where("n_old = 0 OR n_new = 0 OR NOT old_line <=> new_line")
            .select("path", "loaded_at", "line_no", change.alias("change"), "old_line", "new_line"))
