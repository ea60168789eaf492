"""Corpus state and checks: newest load per file, line validation, approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import code_points, tokens
from tessera.operators import quality as Q
from tessera.operators import text as T
from tessera.sources.tables import read_table


def corpus_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the newest load of every file, exact repeats once."""
    return Q.latest_versions(read_table(spark, tables_dir, "corpus_lines"))


CORPUS_LATEST_VERSIONS_SQL = """
SELECT DISTINCT path, line_no, line, loaded_at FROM corpus_lines
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY path)
"""


def corpus_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows with their copies and status: superseded, uncatalogued, blank or ok."""
    classified = Q.classify_corpus_lines(read_table(spark, tables_dir, "corpus_lines"),
                                         read_table(spark, tables_dir, "corpus_files"))
    return classified.select("path", "line_no", "loaded_at", "n_copies", "status")


CORPUS_LINE_VALIDATION_SQL = """
WITH d AS (SELECT path, line_no, loaded_at, any_value(line) AS line, count(*) AS n_copies
           FROM corpus_lines GROUP BY ALL),
n AS (SELECT path, max(loaded_at) AS newest FROM corpus_lines GROUP BY path)
SELECT d.path, d.line_no, d.loaded_at, d.n_copies,
       CASE WHEN d.loaded_at < n.newest THEN 'superseded'
            WHEN f.path IS NULL THEN 'uncatalogued'
            WHEN regexp_matches(d.line, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}]*$') THEN 'blank'
            ELSE 'ok' END AS status
FROM d JOIN n USING (path) LEFT JOIN corpus_files f USING (path)
"""


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens (relative standard error 0.5%)."""
    words = T.token_rows(read_table(spark, tables_dir, "corpus_lines").select("line"))
    return words.agg(F.approx_count_distinct("word", rsd=0.005).cast("double").alias("n_words_est"))


def distinct_nodes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct node names among sources and destinations."""
    from tessera.plans.graph import edges
    e = edges(spark, tables_dir)
    names = e.select(F.explode(F.array("src", "dst")).alias("node"))
    return names.agg(F.approx_count_distinct("node", rsd=0.005).cast("double").alias("n_nodes_est"))


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their counts.

    Counts are summed per task before the shuffle, so each task sends at most
    one partial count per distinct token; the reported counts are exact,
    which is within any tolerance an approximate answer would need.
    """
    counts = T.word_count(read_table(spark, tables_dir, "corpus_lines").select("line"))
    total = counts.agg(F.sum("count").alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("count") >= F.lit(share) * F.col("total"))
            .select("word", F.col("count").cast("double").alias("est_count")))


def line_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line length (code points) at the 0.5, 0.9, 0.99 and 0.999 quantiles, rank error under 1e-4."""
    qs = [0.5, 0.9, 0.99, 0.999]
    lengths = read_table(spark, tables_dir, "corpus_lines").select(code_points("line").alias("n"))
    row = lengths.agg(F.percentile_approx("n", qs, 10000).alias("v"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("length"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.length").cast("long").alias("length"))


def word_count_casefolded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts where case, Unicode form, spacing and edge punctuation do not matter."""
    from tessera.operators.normalize import casefolded_word_count
    return casefolded_word_count(read_table(spark, tables_dir, "corpus_lines").select("line"))


def corpus_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added, removed or changed each time a file was loaded again."""
    return Q.version_changes(read_table(spark, tables_dir, "corpus_lines"))


CORPUS_VERSION_DIFF_SQL = """
WITH d AS (SELECT DISTINCT path, line_no, line, loaded_at FROM corpus_lines),
l AS (SELECT path, loaded_at, lag(loaded_at) OVER (PARTITION BY path ORDER BY loaded_at) AS before
      FROM (SELECT DISTINCT path, loaded_at FROM d)),
n AS (SELECT d.* FROM d JOIN l USING (path, loaded_at) WHERE before IS NOT NULL),
o AS (SELECT d.path, d.line_no, d.line, l.loaded_at FROM d JOIN l ON d.path = l.path AND d.loaded_at = l.before)
SELECT path, loaded_at, line_no,
       CASE WHEN o.line IS NULL THEN 'added' WHEN n.line IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.line AS old_line, n.line AS new_line
FROM n FULL JOIN o USING (path, loaded_at, line_no) WHERE n.line IS DISTINCT FROM o.line
"""
