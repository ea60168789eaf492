import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.links import anchored
from tessera.plans import graph as plans
from tessera.sources.text import edges_from_lines
from tests.oracle import assert_same_rows, rows_of_spark

SAMPLE = [("y", "y"), ("y", "a"), ("a", "y"), ("a", "m"), ("m", "a")]


def edge_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def ranks_of(df):
    return {r.node: r.rank for r in df.collect()}


def test_edge_parse_rules(spark):
    lines = ["a b 9", "a  b", " a b", "# note", "", "a", "a\tb", "x y "]
    got = [(r.src, r.dst) for r in edges_from_lines(
        spark.createDataFrame([(s,) for s in lines], "line string")).collect()]
    assert got == [("a", "b"), ("a", ""), ("", "a"), ("#", "note"), ("x", "y")]


@pytest.mark.parametrize("pairs,step1,step11", [
    (SAMPLE, {"y": Fraction(1, 3), "a": Fraction(1, 2), "m": Fraction(1, 6)},
     {"y": Fraction(811, 2048), "a": Fraction(1261, 3072), "m": Fraction(1189, 6144)}),
    ([("a", "a"), ("a", "b")], {"a": Fraction(1, 2), "b": Fraction(1, 2)},
     {"a": Fraction(1, 2048), "b": Fraction(1, 2048)}),
    ([("s", "a"), ("a", "b"), ("b", "a")], {"a": Fraction(2, 3), "b": Fraction(1, 3)},
     {"a": Fraction(2, 3), "b": Fraction(1, 3)}),
    ([("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("c", "a")],
     {"a": Fraction(2, 3), "b": Fraction(2, 9), "c": Fraction(1, 9)},
     {"a": Fraction(2, 3), "b": Fraction(2, 9), "c": Fraction(1, 9)}),
    ([("a", "b"), ("b", "c")], {"b": Fraction(1, 2), "c": Fraction(1, 2)}, {}),
    ([("a", "a"), ("a", "b"), ("b", "b")], {"a": Fraction(1, 4), "b": Fraction(3, 4)},
     {"a": Fraction(1, 4096), "b": Fraction(4095, 4096)}),
])
def test_pagerank_small_graphs(spark, pairs, step1, step11):
    e = edge_df(spark, pairs)
    trace = G.pagerank_trace(e, 11).collect()
    for step, want in ((1, step1), (11, step11)):
        got = {r.node: r.rank for r in trace if r.step == step}
        assert set(got) == set(want)
        for k, v in want.items():
            assert abs(got[k] - float(v)) < 1e-12
    final = ranks_of(G.pagerank(e, 11))
    assert set(final) == set(step11)


@pytest.mark.parametrize("name", ["EDGE_LIST_PARSE", "ADJACENCY_LISTS", "OUT_DEGREE", "IN_DEGREE",
                                  "COUNT_SOURCES", "DEAD_END_NODES", "REPEATED_EDGES",
                                  "HOST_LINK_GRAPH", "NODE_INDEX", "LINK_MATRIX", "RANK_VOTES_STEP",
                                  "EDGE_LINE_VALIDATION", "LATE_EDGE_FILES", "REACHABLE_WITHIN_HOPS", "TRIANGLE_COUNT"])
def test_graph_jobs_match_sql(spark, sf001, name):
    job = getattr(plans, name.lower())
    assert_same_rows(job(spark, sf001), sf001, getattr(plans, name + "_SQL"))


def test_pagerank_matches_recursive_sql(spark, sf001):
    assert_same_rows(plans.pagerank_job(spark, sf001), sf001, plans.PAGERANK_SQL,
                     rel=1e-9, abs_=1e-15)


def test_rank_trace_and_mass(spark, sf001):
    assert_same_rows(plans.pagerank_trace_job(spark, sf001), sf001, plans.PAGERANK_TRACE_SQL,
                     rel=1e-9, abs_=1e-15)
    mass = sorted(rows_of_spark(plans.rank_mass_trace(spark, sf001)))
    assert len(mass) == 12 and abs(mass[0][2] - 1.0) < 1e-12
    assert all(b[2] <= a[2] + 1e-12 for a, b in zip(mass, mass[1:]))


def test_host_rank_matches_sql(spark, sf001):
    assert_same_rows(plans.host_rank(spark, sf001), sf001, plans.HOST_RANK_SQL, rel=1e-9, abs_=1e-15)


def test_top_ranked_nodes(spark, sf001):
    top = plans.top_ranked_nodes(spark, sf001).collect()
    ranks = ranks_of(plans.pagerank_job(spark, sf001))
    want = sorted(ranks.items(), key=lambda kv: (-round(kv[1], 12), kv[0]))[:100]
    assert [r.node for r in top] == [k for k, _ in want]
    assert [r.position for r in top] == list(range(1, len(want) + 1))


def _dense(pairs):
    names = sorted({x for p in pairs for x in p})
    ix = {n: i for i, n in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for s, d in pairs:
        m[ix[s], ix[d]] += 1
    return names, m


def test_damped_and_personalized_against_numpy(spark):
    pairs = SAMPLE + [("m", "z"), ("q", "y"), ("z", "z2")]
    names, m = _dense(pairs)
    n = len(names)
    deg = m.sum(1)
    p = np.divide(m, deg[:, None], out=np.zeros_like(m), where=deg[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[deg == 0].sum() / n)
    got = ranks_of(G.pagerank_damped(edge_df(spark, pairs)))
    for i, name in enumerate(names):
        assert abs(got[name] - r[i]) < 1e-10
    seed = names.index("a")
    e = np.zeros(n); e[seed] = 1
    r = e.copy()
    for _ in range(2000):
        r = 0.15 * e + 0.85 * (r @ p + r[deg == 0].sum() * e)
    got = ranks_of(G.personalized_pagerank(edge_df(spark, pairs), "a"))
    assert set(got) == {names[i] for i in range(n) if r[i] > 0}
    for name, v in got.items():
        assert abs(v - r[names.index(name)]) < 1e-10


TRAPS = [("a", "t"), ("t", "t"), ("a", "b"), ("b", "c"), ("b", "u"), ("u", "u"), ("u", "u")]


def test_damped_rank_needs_few_steps_with_traps(spark):
    e = edge_df(spark, TRAPS)
    whole = ranks_of(G.pagerank_damped(e))
    few = ranks_of(G.pagerank_damped(e, max_iter=20))
    assert few == pytest.approx(whole, rel=1e-9) and sum(few.values()) == pytest.approx(1)


def test_damped_rank_from_earlier_ranks_needs_few_steps_with_traps(spark):
    earlier = G.pagerank_damped(edge_df(spark, TRAPS[:4]), max_iter=20)
    got = ranks_of(G.pagerank_damped(edge_df(spark, TRAPS), max_iter=20, initial=earlier))
    assert got == pytest.approx(ranks_of(G.pagerank_damped(edge_df(spark, TRAPS))), rel=1e-9)


def test_personalized_rank_needs_few_steps_with_traps(spark):
    got = ranks_of(G.personalized_pagerank(edge_df(spark, TRAPS), "b", max_iter=20))
    # b passes 0.85 of its rank on: half to the dead end c, half to u, which keeps 0.85 of its own.
    b, c, u = 1.0, 0.425, 0.425 / 0.15
    assert got == pytest.approx({"b": b / (b + c + u), "c": c / (b + c + u), "u": u / (b + c + u)}, rel=1e-9)


@pytest.mark.parametrize("scores", [lambda e: G.hits(e, 12), lambda e: G.pagerank_monte_carlo(e, 4)],
                         ids=["hits", "monte_carlo"])
def test_plan_does_not_grow_with_the_steps(spark, capsys, scores):
    scores(edge_df(spark, TRAPS)).explain("cost")
    sizes = re.findall(r"sizeInBytes=(\S+) (\w+)", capsys.readouterr().out)
    assert sizes and {unit.rstrip(",)") for _, unit in sizes} <= {"B", "KiB", "MiB", "GiB", "TiB"}


def test_hits_against_numpy(spark):
    pairs = SAMPLE + [("m", "z"), ("q", "y"), ("a", "m")]
    names, m = _dense(pairs)
    h = np.ones(len(names))
    for _ in range(50):
        a = h @ m; a = a / np.linalg.norm(a)
        h = m @ a; h = h / np.linalg.norm(h)
    got = {r.node: (r.hub, r.authority) for r in G.hits(edge_df(spark, pairs), 50).collect()}
    for i, name in enumerate(names):
        assert abs(got[name][0] - h[i]) < 1e-12 and abs(got[name][1] - a[i]) < 1e-12


def test_components_against_union_find(spark, sf001):
    got = {r.node: r.component for r in plans.weakly_connected_components(spark, sf001).collect()}
    pairs = [(r.src, r.dst) for r in plans.edges(spark, sf001).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, d in pairs:
        rs, rd = find(s), find(d)
        if rs != rd:
            parent[max(rs, rd)] = min(rs, rd)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = {x: min(group) for group in members.values() for x in group}
    assert got == want


def test_until_converged_stops_at_the_first_small_change(spark):
    names, m = _dense(SAMPLE)
    p = m / m.sum(1)[:, None]
    rank, steps, change = np.full(3, 1 / 3), 0, 1.0
    while change > 1e-6:
        new = rank @ p
        rank, steps, change = new, steps + 1, np.abs(new - rank).sum()
    got = {r.node: (r.rank, r.steps) for r in G.pagerank_until_converged(edge_df(spark, SAMPLE), tol=1e-6).collect()}
    assert set(got) == set(names)
    for name, want in zip(names, rank):
        assert abs(got[name][0] - want) < 1e-12 and got[name][1] == steps


def test_rank_change_between_two_runs(spark, sf001):
    rows = plans.pagerank_diff(spark, sf001).collect()
    after = ranks_of(plans.pagerank_job(spark, sf001))
    assert {r.node for r in rows if r.rank_after is not None} == after.keys()
    assert any(r.rank_before is not None for r in rows)
    for r in rows:
        assert r.change == (r.rank_after or 0) - (r.rank_before or 0)


def test_monte_carlo_close_to_exact(spark, sf0001):
    e = plans.edges(spark, sf0001)
    exact = ranks_of(G.pagerank_damped(e))
    est = {r.node: r.rank_est for r in G.pagerank_monte_carlo(e).collect()}
    n = len(exact)
    assert set(est) == set(exact)
    for node, r in exact.items():
        if r >= 10 / n:
            assert abs(est[node] - r) <= 0.1 * r
        else:
            assert abs(est[node] - r) <= 10 / n


def test_kept_links_are_neither_moved_nor_sorted_by_a_join(spark):
    even = spark.range(1000).select((F.col("id") % 500).alias("a"), F.col("id").alias("b"))
    skewed = even.select(F.when(F.col("a") < 250, 1).otherwise(F.col("a")).alias("a"), "b")
    values = spark.range(500).select(F.col("id").alias("a"), F.lit(1.0).alias("rank"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows, spread in ((even, False), (skewed, True)):
            kept = anchored(rows, "a")
            joined = kept.join(values)
            assert bool(kept.hot) == spread and joined.count() == 1000
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert plan.count("ENSURE_REQUIREMENTS") == 1  # only the values travel
            kept.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rank_change_equals_two_rankings(spark):
    rows = [("a", "b", True), ("a", "b", False), ("b", "a", True), ("b", "c", False), ("c", "d", True), ("d", "a", False)]
    edges = spark.createDataFrame(rows, "src string, dst string, early boolean")
    before, after = ranks_of(G.pagerank(edges.where("early"), 3)), ranks_of(G.pagerank(edges, 3))
    got = {r.node: r for r in G.rank_change(edges, "early", 3).collect()}
    assert got.keys() == after.keys() and {n for n in got if got[n].rank_before is not None} == before.keys()
    for node, row in got.items():
        assert abs(row.rank_after - after[node]) < 1e-12 and abs((row.rank_before or 0) - before.get(node, 0)) < 1e-12


def test_until_converged_finds_the_first_small_change_between_measurements(spark):
    changes, ranks = [], [ranks_of(G.pagerank(edge_df(spark, SAMPLE), n)) for n in range(1, 8)]
    for old, new in zip(ranks, ranks[1:]):
        changes.append(sum(abs(new.get(n, 0) - old.get(n, 0)) for n in old.keys() | new.keys()))
    for steps in (5, 6, 7):
        tol = (changes[steps - 3] + changes[steps - 2]) / 2
        assert {r.steps for r in G.pagerank_until_converged(edge_df(spark, SAMPLE), tol).collect()} == {steps}


def test_triangles_equal_plain_counting(spark):
    # Made-up links: a dense group, a hub, both directions, repeats, loops, an empty name and missing ends.
    rng = random.Random(4)
    links = [(f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(150)] + [("hub", f"n{i}") for i in range(30)]
    links += [("b", "a"), ("a", "b"), ("a", "b"), ("", "a"), ("b", ""), ("loop", "loop"), (None, "a"), ("a", None)]
    near = {}
    for a, b in ((a, b) for a, b in links + [(b, a) for a, b in links] if None not in (a, b) and a != b):
        near.setdefault(a, set()).add(b)
    want = {a: (len(near[a]), sum(len(near[a] & near[b]) for b in near[a]) // 2) for a in near}
    found = G.triangle_count(spark.createDataFrame(links, "src string, dst string"))
    rows = found.collect()
    assert len(rows) == len(want) and {r.node: (r.n_neighbours, r.n_triangles) for r in rows} == want
    assert all(r.clustering == (r.n_triangles / (n * (n - 1) / 2) if n > 1 else None) for r in rows for n in [r.n_neighbours])
    # Lists of ends meet node by node; a join on two nodes would move a row for every two links of a node.
    keys = re.findall(r"Join \[([^\]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("," in k for k in keys)
