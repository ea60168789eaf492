"""Link-analysis operators over edges ``src, dst`` (a directed multigraph).

Rank jobs read the edges once, keep the merged links on integer ids in memory by
source, join them with the current ranks, sum the votes per destination with a
partial aggregate before the shuffle, and store every step's ranks, so a lost
executor only recomputes one step.  Names are attached at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from tessera.functions.edges import host_of
from tessera.operators.links import Anchored, anchored, numbered
from tessera.operators.relational import row_index
from tessera.session import shuffle_partitions, stored


MEASURED_EVERY = 4  # steps between two looks at how much ranks still change


# -- shapes -----------------------------------------------------------------

def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each source with all its destinations, repeats and self-loops kept, sorted."""
    return edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("dsts"))


def out_degree(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    return edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))


def count_sources(edges: DataFrame) -> DataFrame:
    """One row: ``n``, the number of distinct sources."""
    return edges.select("src").distinct().agg(F.count(F.lit(1)).alias("n"))


def nodes(edges: DataFrame) -> DataFrame:
    """Every distinct name that is a source or a destination: column ``node``."""
    return (edges.select(F.col("src").alias("node"))
            .unionByName(edges.select(F.col("dst").alias("node"))).distinct())


def dead_end_nodes(edges: DataFrame) -> DataFrame:
    """Destinations that are never a source, with their in-degree."""
    sources = edges.select(F.col("src").alias("dst")).distinct()
    return (in_degree(edges).join(sources, "dst", "left_anti")
            .select(F.col("dst").alias("node"), "in_degree"))


def repeated_edges(edges: DataFrame) -> DataFrame:
    """Edges given by two or more rows, and every self-loop, with the row count."""
    return (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_edges"))
            .where((F.col("n_edges") >= 2) | (F.col("src") == F.col("dst")))
            .withColumn("is_self_loop", F.col("src") == F.col("dst")))


def host_edges(edges: DataFrame) -> DataFrame:
    """Each page link as a link between the hosts of its ends, repeats kept."""
    return edges.select(host_of("src").alias("src"), host_of("dst").alias("dst"))


def host_link_graph(edges: DataFrame) -> DataFrame:
    return (host_edges(edges).groupBy(F.col("src").alias("src_host"), F.col("dst").alias("dst_host"))
            .agg(F.count(F.lit(1)).alias("n_edges")))


def node_index(edges: DataFrame) -> DataFrame:
    """Gap-free ids in ascending binary order of node names."""
    return row_index(nodes(edges), ["node"], "idx").select("idx", "node")


def link_matrix(edges: DataFrame) -> DataFrame:
    """The edge multiset as sparse cells ``(i, j, v)`` over node ids."""
    ids = node_index(edges)
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("v"))
    return (counted.join(ids.select(F.col("node").alias("src"), F.col("idx").alias("i")), "src")
            .join(ids.select(F.col("node").alias("dst"), F.col("idx").alias("j")), "dst")
            .select("i", "j", "v"))


def neighbours(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct ``a, b`` (ids) of different nodes joined by an edge in either direction, both ways round."""
    src = ids.select(F.col("node").alias("src"), F.col("idx").alias("a"))
    dst = ids.select(F.col("node").alias("dst"), F.col("idx").alias("b"))
    apart = edges.where(F.col("src") != F.col("dst"))
    linked = (apart.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
              .join(src, "src").join(dst, "dst"))
    back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return linked.select(F.inline(F.array(F.struct("a", "b"), back)))


# -- undamped rank steps -------------------------------------------------------

def vote_shares(edges: DataFrame) -> DataFrame:
    """``src, dst, share``: the fraction of the source's rank each distinct edge carries.

    Repeated edges are merged first (share = repeats / out-degree), which
    shrinks the table the loop joins against at every step.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    degree = counted.groupBy("src").agg(F.sum("mult").alias("degree"))
    return (counted.join(degree, "src")
            .select("src", "dst", (F.col("mult") / F.col("degree")).alias("share")))


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Every distinct source with rank 1/N, N the number of distinct sources."""
    sources = edges.select(F.col("src").alias("node")).distinct()
    n = count_sources(edges)
    return sources.crossJoin(F.broadcast(n)).select("node", (F.lit(1.0) / F.col("n")).alias("rank"))


def rank_step(shares: DataFrame, ranks: DataFrame) -> DataFrame:
    """One step: ranked sources send rank x share along their edges; votes are summed.

    A node that receives nothing has no row afterwards, so rank can leak
    through dead ends and is never renormalised.
    """
    votes = shares.join(ranks, shares["src"] == ranks["node"]).select(
        F.col("dst").alias("node"), (F.col("rank") * F.col("share")).alias("vote"))
    return votes.groupBy("node").agg(F.sum("vote").alias("rank"))


class _Ranking:
    """The links of ``edges`` on ids, ready for many rank steps."""

    def __init__(self, edges: DataFrame):
        self.ids, links = numbered(edges)
        degree = links.groupBy("a").agg(F.sum("n").alias("degree"))
        self.sources = stored(degree, "sources")
        self.shares = anchored(links.join(self.sources, "a").select("a", "b", (F.col("n") / F.col("degree")).alias(
            "share")), "a")

    def start(self) -> DataFrame:
        """Every source with rank 1/N."""
        n = self.sources.count()
        return self.sources.select(F.col("a").alias("id"), F.lit(1.0 / max(n, 1)).alias("rank"))

    def votes(self, ranks: DataFrame) -> DataFrame:
        """What every node receives when all ranked sources send their rank along their links."""
        return (self.shares.join(ranks.select(F.col("id").alias("a"), "rank")).groupBy(F.col("b").alias("id"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("rank")))

    def named(self, ranks: DataFrame) -> DataFrame:
        return ranks.join(self.ids, "id").select("node", *(c for c in ranks.columns if c != "id"))


def pagerank_trace(edges: DataFrame, steps: int = 11) -> DataFrame:
    """``step, node, rank`` for step 0 (1/N per source) through ``steps``."""
    ranking = _Ranking(edges)
    ranks = ranking.start()
    frames = [ranks.select("id", F.lit(0).alias("step"), "rank")]
    for step in range(1, steps + 1):
        ranks = stored(ranking.votes(ranks), "ranks")
        frames.append(ranks.select("id", F.lit(step).alias("step"), "rank"))
    ranking.shares.release()
    return ranking.named(reduce(DataFrame.unionByName, frames)).select("step", "node", "rank")


def pagerank(edges: DataFrame, steps: int = 11) -> DataFrame:
    """Undamped PageRank after ``steps`` updates: ``node, rank``."""
    ranking = _Ranking(edges)
    ranks = ranking.start()
    for _ in range(steps):
        ranks = stored(ranking.votes(ranks), "ranks")
    ranking.shares.release()
    return stored(ranking.named(ranks), "ranks")


def _change(new: DataFrame, old: DataFrame) -> float:
    """The sum of all absolute differences of rank; a missing rank is 0."""
    both = new.unionByName(old.select("id", (-F.col("rank")).alias("rank"))).groupBy("id").agg(F.sum("rank").alias("d"))
    return both.agg(F.sum(F.abs("d"))).first()[0] or 0.0


def pagerank_until_converged(edges: DataFrame, tol: float = 1e-6, max_steps: int = 100) -> DataFrame:
    """Undamped steps until the L1 change (missing ranks as 0) is at most ``tol``.

    Output: ``node, rank, steps``.  No step changes more than the one before it, as
    links only pass rank on.  So the change is only measured every few steps, and the
    first small one is then looked for among the steps since.
    """
    ranking = _Ranking(edges)
    ranks, measured = [ranking.start()], 0
    while len(ranks) <= max_steps:
        ranks.append(stored(ranking.votes(ranks[-1]), "ranks"))
        steps = len(ranks) - 1
        if steps - measured == MEASURED_EVERY or steps == max_steps:
            if _change(ranks[steps], ranks[steps - 1]) <= tol:
                while steps - 1 > measured and _change(ranks[steps - 1], ranks[steps - 2]) <= tol:
                    steps -= 1
                ranks = ranks[:steps + 1]
                break
            measured = steps
    ranking.shares.release()
    return ranking.named(ranks[-1]).withColumn("steps", F.lit(len(ranks) - 1).cast("int"))


# -- damped and personalised rank ----------------------------------------------

def _total(parts: list[DataFrame]) -> DataFrame:
    """The sum of several ``id, rank`` tables; a missing rank is 0."""
    return reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.sum("rank").alias("rank"))


def _damped(edges: DataFrame, damping: float, tol: float, max_iter: int, seed: str | None,
            initial: DataFrame | None = None) -> DataFrame:
    """Ranks as the sum of what surfers bring who have followed 0, 1, 2... links since their last jump.

    Dead ends send their rank to where jumps lead.  That only makes all jumps
    larger by one factor, so the sum is taken without it and scaled to 1 in the
    end.  Links from a node to itself are solved in advance: however often they are
    followed, they multiply what arrives.  Both would otherwise keep rank going
    round, and more than a hundred steps would be needed.
    """
    ids, links = numbered(edges)
    n = ids.count()
    if n == 0:
        return ids.select("node", F.lit(0.0).alias("rank"))
    loops = F.sum(F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0))
    sources = stored(links.groupBy("a").agg(F.sum("n").alias("degree"), loops.alias("loops")).select(
        "a", "degree", (1 / (1 - F.lit(damping) * F.col("loops") / F.col("degree"))).alias("stay")), "sources")
    shares = stored(links.join(sources, "a").select(
        "a", "b", (F.lit(damping) * F.col("n") / F.col("degree")).alias("share")), "shares")
    stays = sources.select(F.col("a").alias("id"), "stay")
    onward = anchored(stored(shares.where("a <> b").join(stays, F.col("b") == F.col("id")).select(
        "a", "b", (F.col("share") * F.col("stay")).alias("share")), "shares"), "a")
    jumps = (ids.select("id", F.lit(1.0 / n).alias("rank")) if seed is None else
             ids.where(F.col("node") == F.lit(seed)).select("id", F.lit(1.0).alias("rank")))

    def votes(joined: DataFrame) -> DataFrame:
        return joined.groupBy(F.col("b").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))

    def step(ranks: DataFrame) -> DataFrame:
        """What all nodes hold after one step: jumps and votes."""
        return _total([jumps, votes(shares.join(ranks.withColumnRenamed("id", "a"), "a"))])

    arriving, parts = jumps, []
    if initial is not None:  # only what a step changes in the earlier ranks is still to be spread
        known = stored(ids.join(initial.select("node", "rank"), "node", "left").join(stays, "id", "left").select(
            "id", F.coalesce("rank", F.lit(1.0 / n)).alias("rank"), F.col("stay").isNotNull().alias("leads_on")), "ranks")
        total, held = known.agg(F.sum("rank"), F.sum(F.when(F.col("leads_on"), F.col("rank")).otherwise(0.0))).first()
        known = known.where("leads_on").select("id", (F.col("rank") / F.lit(total - damping * held)).alias("rank"))
        arriving = _total([step(known), known.select("id", (-F.col("rank")).alias("rank"))])
        parts = [known]
    arriving = stored(arriving.join(stays, "id").select("id", (F.col("rank") * F.col("stay")).alias("rank")), "ranks")
    parts.append(arriving)
    for it in range(1, max_iter + 1):
        arriving = stored(votes(onward.join(arriving.withColumnRenamed("id", "a"))), "ranks")
        parts.append(arriving)
        if it % 5 == 0 or it == max_iter:
            if (arriving.agg(F.sum(F.abs("rank"))).first()[0] or 0.0) <= tol:
                break
            if len(parts) > 20:
                parts = [stored(_total(parts), "ranks")]
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
    onward.release()
    ranks = stored(step(_total(parts)), "ranks")
    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    out = ranks.join(ids, "id").select("node", (F.col("rank") / F.lit(total)).alias("rank"))
    return out.where(F.col("rank") > 0) if seed is not None else out


def pagerank_damped(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                    max_iter: int = 1000, initial: DataFrame | None = None) -> DataFrame:
    """Damped PageRank over all nodes; dead-end rank is spread evenly; ranks sum to 1.

    ``initial`` (``node, rank``) warm-starts the iteration, for instance from
    the ranks of a slightly smaller graph; new nodes start at 1/N.
    """
    return _damped(edges, damping, tol, max_iter, None, initial)


def personalized_pagerank(edges: DataFrame, seed: str, damping: float = 0.85, tol: float = 1e-12,
                          max_iter: int = 1000) -> DataFrame:
    """PageRank whose teleport and dead-end rank both return to ``seed``; nodes with rank > 0."""
    return _damped(edges, damping, tol, max_iter, seed)


# -- other link analyses -----------------------------------------------------------

def hits(edges: DataFrame, iterations: int = 50) -> DataFrame:
    """Hub and authority scores, L2-normalised; repeats counted.

    Scores only matter up to a common factor until the end, so one job does both
    half steps and a single norm keeps them in range.
    """
    ids, links = numbered(edges)
    # One copy of the links for each direction, so that no step moves them again.
    by_src, by_dst = anchored(links, "a"), anchored(links, "b")

    def passed(kept: Anchored, scores: DataFrame, to: str) -> DataFrame:
        return (kept.join(scores.withColumnRenamed("id", kept.key)).groupBy(F.col(to).alias("id"))
                .agg(F.sum(F.col("n") * F.col("score")).alias("score")))

    def normalised(raw: DataFrame) -> DataFrame:
        norm = raw.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0] or 1.0
        return raw.select("id", (F.col("score") / F.lit(norm)).alias("score"))

    hub = ids.select("id", F.lit(1.0).alias("score"))
    for _ in range(iterations - 1):
        hub = normalised(stored(passed(by_dst, passed(by_src, hub, "b"), "a"), "hubs"))
    authority = normalised(stored(passed(by_src, hub, "b"), "authorities"))
    hub = normalised(stored(passed(by_dst, authority, "a"), "hubs"))
    by_src.release()
    by_dst.release()
    return (ids.join(hub.withColumnRenamed("score", "hub"), "id", "left")
            .join(authority.withColumnRenamed("score", "authority"), "id", "left")
            .select("node", F.coalesce("hub", F.lit(0.0)).alias("hub"),
                    F.coalesce("authority", F.lit(0.0)).alias("authority")))


def weakly_connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest name reachable ignoring direction.

    Label propagation (each node takes the smallest label among itself and its
    neighbours) alternated with pointer jumping (a label takes its own label's
    label), which shortens long chains.  Stops when a propagation step
    changes nothing.  The steps run on ids in the order of the names, and the
    links stay partitioned by the end that reads labels.
    """
    ids = node_index(edges).checkpoint()
    links = (neighbours(edges, ids).repartition(shuffle_partitions(edges.sparkSession), "b")
             .persist(StorageLevel.MEMORY_AND_DISK))
    labels = ids.select(F.col("idx").alias("node"), F.col("idx").alias("label"))
    while True:
        offered = (links.join(labels, links["b"] == labels["node"])
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer")))
        propagated = (labels.join(offered, "node", "left")
                      .select("node", "label",
                              F.least("label", F.coalesce("offer", "label")).alias("new")))
        jumped = (propagated.alias("p")
                  .join(propagated.select(F.col("node").alias("l"), F.col("new").alias("ll")),
                        F.col("p.new") == F.col("l"), "left")
                  .select("node", "label", F.least("new", F.coalesce("ll", "new")).alias("new"))
                  .checkpoint())
        changed = jumped.where(F.col("new") != F.col("label")).limit(1).count()
        labels = jumped.select("node", F.col("new").alias("label"))
        if changed == 0:
            break
    links.unpersist()
    names = ids.select(F.col("idx").alias("label"), F.col("node").alias("component"))
    own = ids.select(F.col("idx").alias("node"), F.col("node").alias("name"))
    return labels.join(names, "label").join(own, "node").select(F.col("name").alias("node"), "component")


def triangle_count(edges: DataFrame) -> DataFrame:
    """``node, n_neighbours, n_triangles, clustering`` with the direction of edges ignored.

    Every link points from the node with fewer neighbours to the one with more.
    Each triangle then has one node where two of its links start, and no node has
    more than about the square root of twice the number of links, hubs included.
    A node's list of such ends, in the same order, goes to each end with what
    follows it there; whatever that end also points to closes a triangle.
    """
    ids = node_index(edges).checkpoint()
    links = neighbours(edges, ids).checkpoint()
    degree = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sized = (links.where("a < b").join(degree.withColumnRenamed("n", "na"), "a")
             .join(degree.select(F.col("a").alias("b"), F.col("n").alias("nb")), "b"))
    one, other = (F.struct(F.col(n).alias("n"), F.col(end).alias("end")) for n, end in (("na", "a"), ("nb", "b")))
    out = sized.select(F.least(one, other)["end"].alias("a"), F.greatest(one, other).alias("to"))
    lists = out.groupBy("a").agg(F.array_sort(F.collect_list("to"))["end"].alias("ends")).checkpoint()
    following = (lists.select("a", "ends", F.posexplode("ends").alias("at", "b"))
                 .select("a", "b", F.slice("ends", F.col("at") + 2, F.size("ends")).alias("rest")).where(F.size("rest") > 0))
    corners = (following.join(lists.select(F.col("a").alias("b"), "ends"), "b")
               .select("a", "b", F.explode(F.array_intersect("rest", "ends")).alias("c")))
    triangles = (corners.select(F.explode(F.array("a", "b", "c")).alias("a")).groupBy("a")
                 .agg(F.count(F.lit(1)).alias("t")))
    found, n = F.coalesce("t", F.lit(0)).cast("long"), F.col("n")
    return (degree.join(triangles, "a", "left").join(ids, F.col("a") == F.col("idx"))
            .select("node", n.alias("n_neighbours"), found.alias("n_triangles"),
                    F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering")))


def rank_change(edges: DataFrame, early: str, steps: int = 11) -> DataFrame:
    """``node, rank_before, rank_after, change``: undamped PageRank from the rows where ``early`` holds, and from all.

    Both ranks take their steps together: a link passes on either with its own share.
    A node that is not ranked from the early rows has no ``rank_before``.
    """
    ids, links = numbered(edges, n_early=F.count_if(early))
    sources = stored(links.groupBy("a").agg(F.sum("n").alias("degree"), F.sum("n_early").alias("early_degree")), "sources")
    shares = anchored(links.join(sources, "a").select(
        "a", "b", (F.col("n") / F.col("degree")).alias("share"),
        F.when(F.col("n_early") > 0, F.col("n_early") / F.col("early_degree")).alias("early_share")), "a")
    n, n_early = sources.agg(F.count(F.lit(1)), F.count_if(F.col("early_degree") > 0)).first()
    ranks = sources.select(
        F.col("a").alias("id"), F.lit(1.0 / max(n, 1)).alias("rank_after"),
        F.when(F.col("early_degree") > 0, F.lit(1.0 / max(n_early, 1))).alias("rank_before"))
    for _ in range(steps):
        ranks = stored(shares.join(ranks.withColumnRenamed("id", "a")).groupBy(F.col("b").alias("id")).agg(
            F.sum(F.col("rank_after") * F.col("share")).alias("rank_after"),
            F.sum(F.col("rank_before") * F.col("early_share")).alias("rank_before")), "ranks")
    shares.release()
    return ranks.join(ids, "id").select("node", "rank_before", "rank_after", (
        F.col("rank_after") - F.coalesce("rank_before", F.lit(0.0))).alias("change"))


def reachable_within_hops(edges: DataFrame, start: str, max_hops: int = 3) -> DataFrame:
    """Nodes reachable from ``start`` by 0 to ``max_hops`` directed edges, with the fewest hops."""
    spark = edges.sparkSession
    links = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    seen = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = seen
    for hop in range(1, max_hops + 1):
        nxt = (links.join(frontier, links["src"] == frontier["node"]).select(F.col("dst").alias("node"))
               .distinct().join(seen, "node", "left_anti")
               .select("node", F.lit(hop).alias("hops")).checkpoint())
        seen = seen.unionByName(nxt).checkpoint()
        frontier = nxt
    links.unpersist()
    return seen


def pagerank_monte_carlo(edges: DataFrame, walks_per_node: int = 32, damping: float = 0.85,
                         seed: int = 17) -> DataFrame:
    """Damped PageRank estimated from simulated random surfers: ``node, rank_est``.

    ``walks_per_node`` surfers start at every node.  At each step a surfer
    stops with probability 1 - damping; otherwise it follows a uniformly
    chosen out-edge (repeats count), or jumps to a uniformly chosen node from
    a dead end.  A node's estimate is its share of all visits.  Surfers are
    rows, so the walk is spread over the cluster; every step's surfers are
    stored, which also pins their random choices if a task is re-run.

    Edges are numbered by source, and after them one jump to each node.  A surfer
    knows the range of numbers it may choose from, so one join on the number moves
    it, and no popular node gathers rows in one task.
    """
    spark = edges.sparkSession
    ids = stored(node_index(edges), "nodes")
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank_est double")
    src_ids = ids.select(F.col("node").alias("src"), F.col("idx").alias("s"))
    dst_ids = ids.select(F.col("node").alias("dst"), F.col("idx").alias("at"))
    links = stored(row_index(edges.join(src_ids, "src").join(dst_ids, "dst").select("s", "at"), ["s", "at"], "way"), "links")
    n_links = links.count()
    choices = links.groupBy(F.col("s").alias("at")).agg(F.min("way").alias("first"), F.count(F.lit(1)).alias("n_ways"))
    places = stored(ids.select(F.col("idx").alias("at")).join(choices, "at", "left").select(
        "at", F.coalesce("first", F.lit(n_links)).alias("first"), F.coalesce("n_ways", F.lit(n)).alias("n_ways")), "places")
    jumps = places.select((F.col("at") + F.lit(n_links)).alias("way"), "at")
    ways = (links.select("way", "at").unionByName(jumps).join(places, "at")
            .repartition(shuffle_partitions(spark), "way").persist(StorageLevel.MEMORY_AND_DISK))
    surfers = stored(places.withColumn("walk", F.explode(F.sequence(F.lit(1), F.lit(walks_per_node)))).drop("walk"), "surfers")
    visits, step = [surfers.select("at")], 0
    while surfers.limit(1).count() > 0:
        step += 1
        way = F.col("first") + F.floor(F.rand(seed * 7919 + 2 * step + 1) * F.col("n_ways"))
        moving = surfers.where(F.rand(seed * 7919 + 2 * step) < F.lit(damping)).select(way.cast("long").alias("way"))
        surfers = stored(moving.join(ways, "way").select("at", "first", "n_ways"), "surfers")
        visits.append(surfers.select("at"))
    ways.unpersist()
    per_node = stored(reduce(DataFrame.unionByName, visits).groupBy("at").agg(F.count(F.lit(1)).alias("v")), "visits")
    total = per_node.agg(F.sum("v").alias("total"))
    return (ids.join(per_node, ids["idx"] == per_node["at"], "left").crossJoin(F.broadcast(total))
            .select("node", (F.coalesce("v", F.lit(0)) / F.col("total")).alias("rank_est")))
