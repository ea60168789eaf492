"""Strong components and the bow tie against plain graph searches."""

import random

import pytest

from tessera.operators import reach

def random_edges(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    names = [f"v{i}" for i in range(80)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(95)]
    hub = [("hub", n) for n in names[:60]] + [(n, "hub") for n in names[70:75]]
    return edges + edges[:9] + (hub if seed % 2 else [])


def search(edges, start: set) -> set:
    follow = {}
    for a, b in edges:
        follow.setdefault(a, set()).add(b)
    seen, todo = set(start), list(start)
    while todo:
        for b in follow.get(todo.pop(), ()):
            if b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def plain_components(edges) -> dict[str, tuple]:
    names = {n for e in edges for n in e}
    back = [(b, a) for a, b in edges]
    out = {}
    for n in names:
        group = search(edges, {n}) & search(back, {n})
        inside = any(a in group and b in group for a, b in edges)
        leaves = any(a in group and b not in group for a, b in edges)
        out[n] = (min(group), len(group), inside and not leaves)
    return out


def plain_regions(edges) -> dict[str, str]:
    groups = plain_components(edges)
    _, best = min((-size, name) for name, size, _ in groups.values())
    core = {n for n, g in groups.items() if g[0] == best}
    back = [(b, a) for a, b in edges]
    below, above = search(edges, core) - core, search(back, core) - core
    after, before = search(edges, above), search(back, below)
    out = {}
    for n in groups:
        sides = (n in after) + (n in before)
        out[n] = ("core" if n in core else "in" if n in above else "out" if n in below
                  else ("apart", "tendril", "tube")[sides])
    return out


SMALL = [("b", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("", "x"), ("x", ""), ("l", "l"), ("l", "m")]
CHAIN = [(f"n{i:02}", f"n{i + 1:02}") for i in range(40)] + [("n40", "n30")]


def test_components_equal_a_plain_search(spark):
    edges = SMALL + CHAIN + [(f"{i}{a}", f"{i}{b}") for i in range(4) for a, b in random_edges(i)]
    rows = reach.strongly_connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert len(rows) == len({n for e in edges for n in e})
    assert {r.node: (r.component, r.n_nodes, r.is_trap) for r in rows} == plain_components(edges)


# A core of three with a way in, a way out, a tube past it, tendrils on both sides and a group apart.
REGIONS = ([("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("i1", "i2"), ("i2", "c1"), ("c2", "o1"), ("o1", "o2"), ("i1", "t1"), ("t1", "t2"),
            ("t2", "o1"), ("i2", "d1"), ("d1", "d2"), ("e1", "e2"), ("e2", "o2"), ("x", "y"), ("t1", "d2"), ("c1", "c2"), ("i1", "i1")])


@pytest.mark.parametrize("edges", [SMALL, random_edges(1), REGIONS], ids=["small", "random", "regions"])
def test_regions_equal_a_plain_search(spark, edges):
    rows = reach.bow_tie(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: r.region for r in rows} == plain_regions(edges)


def test_no_edges_give_no_rows(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert reach.strongly_connected_components(none).collect() == []
    assert reach.bow_tie(none).collect() == []


def test_a_search_drops_links_it_has_used(spark, monkeypatch):
    kept, store = [], reach.stored

    def watched(df, name):
        out = store(df, name)
        if name == "links":
            kept.append(out.count())
        return out

    monkeypatch.setattr(reach, "stored", watched)
    links = [(0, i) for i in range(1, 41)] + [(i, i % 40 + 1) for i in range(1, 41)] + [(1, 50), (50, 51), (2, 60), (60, 61)]
    ids = [spark.createDataFrame([(i,)], "id long") for i in (0, 60)]
    found = reach.reached(spark.createDataFrame(links, "a long, b long"), *ids)
    assert {r.id for r in found.collect()} == {*range(41), 50, 51}
    assert kept == [83, 3]  # first all but the link to the node already placed, then only what leads on
