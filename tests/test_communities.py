"""Communities of links against modularity worked out by hand and a serial search."""

import random
from collections import Counter, defaultdict

import pytest
from tessera.plans import graph
from tests.oracle import duck


def figures(edges, place):
    """Modularity, and the largest gain of merging two communities."""
    edges = [(a, b) for a, b in edges if a != b]
    ends, between = Counter(), Counter()
    for a, b in edges:
        ends[place[a]] += 1
        ends[place[b]] += 1
        between[tuple(sorted((place[a], place[b])))] += 1
    w = len(edges)
    quality = sum(between[c, c] / w - (n / (2 * w)) ** 2 for c, n in ends.items())
    gain = max((n / w - ends[a] * ends[b] / (2 * w * w) for (a, b), n in between.items() if a != b), default=0)
    return quality, gain


def serial_search(edges):
    """Single nodes, then whole communities, moved one by one while modularity rises."""
    links, inner = Counter(), Counter()
    for a, b in edges:
        if a != b:
            links[a, b] += 1
            links[b, a] += 1
    total, place = sum(links.values()), {n: n for e in edges for n in e}
    while True:
        near, ends = defaultdict(list), Counter(inner)
        for (a, b), n in links.items():
            near[a].append((b, n))
            ends[a] += n
        home, size, changed, moving = {n: n for n in set(place.values())}, Counter(ends), False, True
        while moving:
            moving = False
            for a in sorted(near):
                ties = Counter({home[a]: 0})
                for b, n in near[a]:
                    ties[home[b]] += n
                size[home[a]] -= ends[a]
                score = {c: n - ends[a] * size[c] / total for c, n in ties.items()}
                best = max(score, key=lambda c: (score[c], c))
                if score[best] > score[home[a]] + 1e-9:
                    home[a], moving, changed = best, True, True
                size[home[a]] += ends[a]
        if not changed:
            return place
        place = {n: home[c] for n, c in place.items()}
        old, links, held = links, Counter(), Counter()
        for a, n in inner.items():
            held[home[a]] += n
        for (a, b), n in old.items():
            if home[a] == home[b]:
                held[home[a]] += n
            else:
                links[home[a], home[b]] += n
        inner = held


def test_job_is_as_good_as_a_serial_search(spark, sf0001):
    con = duck(sf0001)
    edges = con.execute(f"WITH {graph.EDGES_CTE} SELECT src, dst FROM edges").fetchall()
    con.close()
    rows = graph.link_communities(spark, sf0001).collect()
    place = {r.node: r.community for r in rows}
    assert len(rows) == len(place) and place.keys() == {n for e in edges for n in e}
    assert all(c == min(n for n in place if place[n] == c) for c in set(place.values()))
    quality, gain = figures(edges, place)
    assert gain <= 1e-6 and quality >= 0.9 * figures(edges, serial_search(edges))[0]
