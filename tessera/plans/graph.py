"""Link-analysis jobs over ``edge_lines``.

An edge line is split at single spaces: the first piece is the source, the
second the destination, further pieces are ignored, and a line without a
space is not an edge.  Every row counts, repeated rows included.  Names
compare by exact code points.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.edges import edge_pieces, is_edge
from tessera.operators import communities, graph as G, reach, surroundings
from tessera.sources.tables import read_table
from tessera.sources.text import edges_from_lines

START_PAGE = "wiki.example/Start"


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` of every edge line of the table."""
    return edges_from_lines(read_table(spark, tables_dir, "edge_lines").select("line"))


# DuckDB spelling of the same edge parse, shared by the SQL checks below.
EDGES_CTE = """edges AS (
  SELECT split_part(line, ' ', 1) AS src, split_part(line, ' ', 2) AS dst
  FROM edge_lines WHERE position(' ' IN line) > 0)"""


def edge_list_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge line as ``path, line_no, src, dst``, repeated rows kept."""
    return edges_from_lines(read_table(spark, tables_dir, "edge_lines"), keep=["path", "line_no"])


EDGE_LIST_PARSE_SQL = """
SELECT path, line_no, split_part(line, ' ', 1) AS src, split_part(line, ' ', 2) AS dst
FROM edge_lines WHERE position(' ' IN line) > 0
"""


def malformed_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not edges, with path and line number, for the quarantine."""
    lines = read_table(spark, tables_dir, "edge_lines")
    return lines.where(~is_edge("line")).select("path", "line_no", "line")


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.adjacency_lists(edges(spark, tables_dir))


ADJACENCY_LISTS_SQL = f"""
WITH {EDGES_CTE}
SELECT src, list_sort(list(dst)) AS dsts FROM edges GROUP BY src
"""


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degree(edges(spark, tables_dir))


OUT_DEGREE_SQL = f"WITH {EDGES_CTE} SELECT src, count(*) AS degree FROM edges GROUP BY src"


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.in_degree(edges(spark, tables_dir))


IN_DEGREE_SQL = f"WITH {EDGES_CTE} SELECT dst, count(*) AS in_degree FROM edges GROUP BY dst"


def count_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.count_sources(edges(spark, tables_dir))


COUNT_SOURCES_SQL = f"WITH {EDGES_CTE} SELECT count(DISTINCT src) AS n FROM edges"


def dead_end_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dead_end_nodes(edges(spark, tables_dir))


DEAD_END_NODES_SQL = f"""
WITH {EDGES_CTE}
SELECT dst AS node, count(*) AS in_degree FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
"""


def repeated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.repeated_edges(edges(spark, tables_dir))


REPEATED_EDGES_SQL = f"""
WITH {EDGES_CTE}
SELECT src, dst, count(*) AS n_edges, src = dst AS is_self_loop FROM edges
GROUP BY src, dst HAVING count(*) >= 2 OR src = dst
"""


def host_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.host_link_graph(edges(spark, tables_dir))


HOST_LINK_GRAPH_SQL = f"""
WITH {EDGES_CTE}
SELECT split_part(src, '/', 1) AS src_host, split_part(dst, '/', 1) AS dst_host, count(*) AS n_edges
FROM edges GROUP BY 1, 2
"""


def node_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.node_index(edges(spark, tables_dir))


NODE_INDEX_SQL = f"""
WITH {EDGES_CTE}, n AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT row_number() OVER (ORDER BY node) - 1 AS idx, node FROM n
"""


def link_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.link_matrix(edges(spark, tables_dir))


LINK_MATRIX_SQL = f"""
WITH {EDGES_CTE}, n AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
ids AS (SELECT node, row_number() OVER (ORDER BY node) - 1 AS idx FROM n)
SELECT s.idx AS i, d.idx AS j, count(*) AS v
FROM edges e JOIN ids s ON e.src = s.node JOIN ids d ON e.dst = d.node GROUP BY 1, 2
"""


def pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undamped PageRank after eleven steps."""
    return G.pagerank(edges(spark, tables_dir), steps=11)


def _rank_sql(edges_cte: str, select: str) -> str:
    return f"""
WITH RECURSIVE {edges_cte},
e AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree FROM edges),
r(step, node, rank) AS (
  SELECT 0, src, CAST(1 AS DOUBLE) / count(*) OVER () FROM (SELECT DISTINCT src FROM e)
  UNION ALL
  SELECT step + 1, dst, sum(rank / degree)
  FROM r JOIN e ON node = src WHERE step < 11 GROUP BY step, dst)
{select}
"""


PAGERANK_SQL = _rank_sql(EDGES_CTE, "SELECT node, rank FROM r WHERE step = 11")
PAGERANK_TRACE_SQL = _rank_sql(EDGES_CTE, "SELECT CAST(step AS INTEGER) AS step, node, rank FROM r")
RANK_VOTES_STEP_SQL = _rank_sql(EDGES_CTE, "SELECT node, rank FROM r WHERE step = 1")
RANK_MASS_TRACE_SQL = _rank_sql(
    EDGES_CTE, "SELECT CAST(step AS INTEGER) AS step, count(*) AS n_nodes, sum(rank) AS total_rank "
               "FROM r GROUP BY step")
HOST_RANK_SQL = _rank_sql(
    EDGES_CTE.replace("split_part(line, ' ', 1) AS src", "split_part(split_part(line, ' ', 1), '/', 1) AS src")
    .replace("split_part(line, ' ', 2) AS dst", "split_part(split_part(line, ' ', 2), '/', 1) AS dst"),
    "SELECT node AS host, rank FROM r WHERE step = 11")


def pagerank_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at step 0 and after each of the eleven steps."""
    return G.pagerank_trace(edges(spark, tables_dir), steps=11)


def rank_votes_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranks after one step from 1/N per source."""
    e = edges(spark, tables_dir)
    return G.rank_step(G.vote_shares(e), G.initial_ranks(e))


def rank_mass_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked nodes and total rank at every step, showing leakage through dead ends."""
    trace = G.pagerank_trace(edges(spark, tables_dir), steps=11)
    return trace.groupBy("step").agg(F.count(F.lit(1)).alias("n_nodes"),
                                     F.sum("rank").alias("total_rank"))


def top_ranked_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred highest ranks after eleven steps; ranks equal to 12 places are tied."""
    ranks = pagerank_job(spark, tables_dir)
    order = [F.round("rank", 12).desc(), F.col("node").asc()]
    top = ranks.orderBy(*order).limit(100)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "node", "rank")


def host_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undamped eleven-step PageRank of the host graph (each page link is one host link)."""
    return G.pagerank(G.host_edges(edges(spark, tables_dir)), steps=11).select(
        F.col("node").alias("host"), "rank")


def pagerank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pagerank_until_converged(edges(spark, tables_dir), tol=1e-6, max_steps=100)


def pagerank_damped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pagerank_damped(edges(spark, tables_dir))


def personalized_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.personalized_pagerank(edges(spark, tables_dir), START_PAGE)


def hits_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.hits(edges(spark, tables_dir), iterations=50)


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.weakly_connected_components(edges(spark, tables_dir))


def reachable_within_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.reachable_within_hops(edges(spark, tables_dir), START_PAGE, 3)


REACHABLE_WITHIN_HOPS_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
walk(node, hops) AS (
  SELECT '{START_PAGE}', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.hops < 3)
SELECT node, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node
"""


def edge_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines counted by their first problem: not_edge, empty_node, extra_fields, self_loop, ok."""
    return classify_edge_lines(read_table(spark, tables_dir, "edge_lines")).groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"))


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Every edge line with its status; the non-ok rows form the quarantine."""
    pieces = edge_pieces("line")
    status = (F.when(~is_edge("line"), "not_edge")
              .when((pieces[0] == "") | (pieces[1] == ""), "empty_node")
              .when(F.size(pieces) > 2, "extra_fields")
              .when(pieces[0] == pieces[1], "self_loop")
              .otherwise("ok"))
    return lines.withColumn("status", status)


EDGE_LINE_VALIDATION_SQL = """
SELECT status, count(*) AS n_rows FROM (
  SELECT CASE WHEN position(' ' IN line) = 0 THEN 'not_edge'
              WHEN split_part(line, ' ', 1) = '' OR split_part(line, ' ', 2) = '' THEN 'empty_node'
              WHEN len(string_split(line, ' ')) > 2 THEN 'extra_fields'
              WHEN split_part(line, ' ', 1) = split_part(line, ' ', 2) THEN 'self_loop'
              ELSE 'ok' END AS status
  FROM edge_lines) GROUP BY status
"""


def late_edge_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge-list file's crawl day (its YYYY-MM-DD folder) and arrival delay in hours."""
    lines = read_table(spark, tables_dir, "edge_lines").select("path", "arrived_at")
    crawl = F.try_to_date(F.regexp_extract("path", r"(^|/)(\d{4}-\d{2}-\d{2})(/|$)", 2), "yyyy-MM-dd")
    first = lines.groupBy("path").agg(F.min("arrived_at").alias("first_arrived"))
    return first.select(
        "path", crawl.alias("crawl_date"), "first_arrived",
        ((F.unix_micros("first_arrived") - F.unix_date(crawl).cast("long") * 86_400_000_000)
         / 3_600_000_000.0).alias("delay_hours"))


LATE_EDGE_FILES_SQL = """
SELECT path, CAST(regexp_extract(path, '(^|/)(\\d{4}-\\d{2}-\\d{2})(/|$)', 2) AS DATE) AS crawl_date,
       min(arrived_at) AS first_arrived,
       (epoch_us(min(arrived_at)) - epoch_us(CAST(regexp_extract(path, '(^|/)(\\d{4}-\\d{2}-\\d{2})(/|$)', 2) AS TIMESTAMP))) / 3600000000.0 AS delay_hours
FROM edge_lines GROUP BY path
"""


def pagerank_monte_carlo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped PageRank estimated by simulating random surfers (32 per node)."""
    return G.pagerank_monte_carlo(edges(spark, tables_dir))


def edge_list_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table with every read line once, however often its file was read."""
    return edges_from_lines(distinct_edge_lines(spark, tables_dir), keep=["path", "line_no", "arrived_at"]).select(
        "path", "line_no", "src", "dst", "arrived_at")


def distinct_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per path and line number."""
    return (read_table(spark, tables_dir, "edge_lines").groupBy("path", "line_no")
            .agg(F.min("line").alias("line"), F.min("arrived_at").alias("arrived_at")))


EDGE_LIST_DEDUP_SQL = """
SELECT DISTINCT path, line_no, split_part(line, ' ', 1) AS src, split_part(line, ' ', 2) AS dst, arrived_at
FROM edge_lines WHERE position(' ' IN line) > 0
"""


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours and triangles of every node, to find tightly knit groups such as link farms."""
    return G.triangle_count(edges(spark, tables_dir))


TRIANGLE_COUNT_SQL = f"""
WITH {EDGES_CTE},
l AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
t AS (SELECT x.a, count(*) AS n FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = y.b AND z.b = x.a
      WHERE x.b < y.b GROUP BY x.a),
d AS (SELECT a, count(*) AS n FROM l GROUP BY a)
SELECT d.a AS node, d.n AS n_neighbours, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM d LEFT JOIN t USING (a)
"""


def pagerank_diff(spark: SparkSession, tables_dir: str, before: dt.datetime = dt.datetime(
        2026, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Undamped ranks from the edges that arrived before a time, from all edges, and their change."""
    lines = read_table(spark, tables_dir, "edge_lines").withColumn("early", F.col("arrived_at") < F.lit(before))
    return G.rank_change(edges_from_lines(lines, keep=["early"]), "early")


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nodes that all reach one another, and the traps that rank cannot leave."""
    return reach.strongly_connected_components(edges(spark, tables_dir))


def bow_tie_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's place in the bow tie: the core, what leads there, what it leads to, and the rest."""
    return reach.bow_tie(edges(spark, tables_dir))


def near_node_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of nodes within one to ten links of each node."""
    return surroundings.near_node_counts(edges(spark, tables_dir))


def link_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each node lies in the densest part of the link graph."""
    return surroundings.core_numbers(edges(spark, tables_dir))


def link_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities whose nodes link to one another far more than chance would have it; logs their modularity."""
    found, quality = communities.link_communities(edges(spark, tables_dir))
    logging.getLogger(__name__).info("modularity of the communities: %.6f", quality)
    return found
