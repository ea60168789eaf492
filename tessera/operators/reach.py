"""Who reaches whom in a directed link graph: strong components and the bow tie around the largest.

Every node takes the smallest label among the nodes that reach it.  Two nodes of
different labels cannot lie on a common cycle, so links between them are dropped,
and the same search backwards finds the nodes that also reach the node of their
label: together they are one component.  What is left is searched again.  Labels
follow a random order of the nodes, which splits what is left about in half each
time, and they also jump to the label of their own label, which halves long paths.
Nodes without links in or without links out are set aside first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tessera.operators.links import numbered
from tessera.session import stored


def least_ancestor(links: DataFrame) -> DataFrame:
    """``node, label`` for every end of ``links`` (a to b): the smallest node that reaches it, itself included."""
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().select(
        "node", F.col("node").alias("label"))
    changed = labels
    while True:
        offers = (links.join(changed, links["a"] == changed["node"]).groupBy(F.col("b").alias("node"))
                  .agg(F.min("label").alias("offer")))
        moved = labels.join(offers, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("offer", "label")).alias("new"))
        jump = moved.select(F.col("node").alias("new"), F.col("new").alias("further"))
        moved = stored(moved.join(jump, "new").select("node", "label", F.least("new", "further").alias("new")),
                       "labels")
        labels = moved.select("node", F.col("new").alias("label"))
        changed = moved.where("new < label").select("node", F.col("new").alias("label"))
        if not changed.limit(1).count():
            return labels


def between(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The links with both ends among ``nodes`` (node)."""
    return stored(links.join(nodes.withColumnRenamed("node", "a"), "a", "left_semi")
                  .join(nodes.withColumnRenamed("node", "b"), "b", "left_semi").select("a", "b"), "links")


def without_loose_ends(links: DataFrame) -> tuple[DataFrame, int]:
    """``links`` between nodes that have links in and links out, while leaving others out still helps."""
    n = links.count()
    while n:
        inner = (links.select(F.col("a").alias("node")).distinct()
                 .intersect(links.select(F.col("b").alias("node")).distinct()))
        rest = between(links, inner)
        before, n, links = n, rest.count(), rest
        if n > 0.9 * before:
            break
    return links, n


def strong_labels(links: DataFrame) -> DataFrame:
    """``node, label`` for the nodes of ``links`` (a to b, a <> b) that lie on a cycle; others have no row.

    Nodes on a common cycle share a label, one of them.
    """
    found = [links.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)]
    while True:
        links, n = without_loose_ends(links)
        if not n:
            return reduce(DataFrame.unionByName, found)
        down = least_ancestor(links)
        inside = stored(links.join(down.select(F.col("node").alias("a"), F.col("label").alias("la")), "a")
                        .join(down.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
                        .where("la = lb").select("a", "b"), "links")
        up = least_ancestor(inside.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # In the part of a label its own node is the smallest, so whoever reaches it ends with the same label.
        both = stored(down.join(up.withColumnRenamed("label", "back"), "node").select(
            "node", "label", (F.col("label") == F.col("back")).alias("closed")), "labels")
        found.append(both.where("closed").select("node", "label"))
        open_ = both.where("NOT closed").select("node")
        links = between(inside, open_)


def _strong(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored ``id, node, label`` with each node's component, and links ``a, b`` on ids."""
    ids, links = numbered(edges)
    labels = strong_labels(links.where("a <> b").select("a", "b"))
    return stored(ids.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "node", F.coalesce("label", "id").alias("label")), "components"), links.select("a", "b")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``node, component, n_nodes, is_trap`` for every node of ``edges`` (src, dst).

    ``component`` is the smallest name among the nodes that reach the node and
    are reached from it.  A trap has links inside and none that leave it.
    """
    nodes, links = _strong(edges)
    ends = (links.join(nodes.select(F.col("id").alias("a"), F.col("label").alias("la")), "a")
            .join(nodes.select(F.col("id").alias("b"), F.col("label").alias("lb")), "b"))
    traps = ends.groupBy(F.col("la").alias("label")).agg(F.bool_and(F.col("la") == F.col("lb")).alias("is_trap"))
    named = nodes.groupBy("label").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("n_nodes"))
    return (nodes.join(named.join(traps, "label", "left"), "label")
            .select("node", "component", "n_nodes", F.coalesce("is_trap", F.lit(False)).alias("is_trap")))


def reached(links: DataFrame, start: DataFrame, placed: DataFrame) -> DataFrame:
    """``id`` of the nodes that ``links`` (a to b) lead to from the nodes of ``start`` (id), those included.

    The search does not enter nodes of ``placed`` (id).  Links to nodes it has seen are
    of no more use; they are left out each time the number of such nodes has doubled.
    """
    seen = front = stored(start.select("id").distinct(), "reached")
    n_seen, n_left_out = seen.count(), 0
    while True:
        known = seen.unionByName(placed)
        if n_seen >= 2 * n_left_out:
            links = stored(links.join(known.withColumnRenamed("id", "b"), "b", "left_anti").select("a", "b"), "links")
            n_left_out = n_seen
        front = stored(links.join(front.withColumnRenamed("id", "a"), "a", "left_semi")
                       .select(F.col("b").alias("id")).distinct().join(known, "id", "left_anti"), "reached")
        n_new = front.count()
        if not n_new:
            return seen
        seen, n_seen = stored(seen.unionByName(front), "reached"), n_seen + n_new


def bow_tie(edges: DataFrame) -> DataFrame:
    """``node, region`` for every node of ``edges``, seen from the largest strong component.

    Regions: ``core``; ``in`` leads to it and ``out`` is led to; ``tube`` runs
    from ``in`` to ``out`` past the core; ``tendril`` hangs on one of the two;
    ``apart`` has no part in it.  Of equally large components the one with the
    smallest name is the core.

    No search enters nodes that an earlier one has placed.  A way to a tube or tendril
    through the core or ``out``, or from it through ``in``, would have placed it, too.
    """
    nodes, links = _strong(edges)
    largest = (nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"))
               .orderBy(F.desc("n"), "first").limit(1))
    core = stored(nodes.join(F.broadcast(largest.select("label")), "label", "left_semi").select("id"), "core")
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    above = reached(back, core, core)
    below = reached(links, core, above)
    placed = above.unionByName(below)
    from_in = reached(links, above.join(core, "id", "left_anti"), placed)
    to_out = reached(back, below.join(core, "id", "left_anti"), placed)
    out = nodes
    for name, part in (("core", core), ("above", above), ("below", below), ("from_in", from_in), ("to_out", to_out)):
        out = out.join(part.withColumn(name, F.lit(True)), "id", "left")
    region = (F.when(F.col("core"), "core").when(F.col("above"), "in").when(F.col("below"), "out")
              .when(F.col("from_in") & F.col("to_out"), "tube")
              .when(F.coalesce("from_in", "to_out"), "tendril").otherwise("apart"))
    return out.select("node", region.alias("region"))
