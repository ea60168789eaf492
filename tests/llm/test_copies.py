"""Exact copies, near copies, components and shared lines against brute force on small rows."""

import hashlib
import random
import re

import pytest
import xxhash

from tessera.llm.components import components
from tessera.llm.exact_copies import drop_exact_copies, exact_copies
from tessera.llm.shared_lines import drop_shared_lines
from tessera.llm.simhash import drop_near_copies, fingerprints, near_copies, near_links

WHITE = re.compile(r"[\x20\x09-\x0D]")


def texts() -> list[tuple]:
    """Invented texts with copies, near copies, odd white space, NULL and very long ones."""
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "ZETA", "ετα", "日本", "x", "1"]
    rows = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    rows += rows[:10] + [r.replace(" ", "  \n") for r in rows[:5]] + [r + " tail" for r in rows[:20]]
    rows += [None, "", " \t\n", "\u00a0", "one", "ONE", "one two", "long word " * 20_000]
    return [(i * 3 + 1, t, i) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names the operators use themselves.
    return spark.createDataFrame(texts(), "doc_id long, text string, keep_id long").repartition(5).cache()


def test_exact_copies_equal_brute_force(docs):
    groups: dict[str, list] = {}
    for doc_id, text, _ in texts():
        groups.setdefault(WHITE.sub("", text or ""), []).append((-len(text or ""), doc_id))
    expected = {(d, min(g)[1], len(g), d == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, d in g}
    assert {tuple(r) for r in exact_copies(docs).collect()} == expected


def test_exact_copies_stay_exact_when_the_filter_is_far_too_small(docs):
    assert ({tuple(r) for r in exact_copies(docs, max_slots=16).collect()}
            == {tuple(r) for r in exact_copies(docs).collect()})


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(docs):
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    kept = [WHITE.sub("", r.text or "") for r in left.collect()]
    assert sorted(kept) == sorted({WHITE.sub("", t or "") for _, t, _ in texts()})


def fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(nodes, linked) -> dict:
    """Smallest node reachable from every node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_copies_equal_brute_force(docs):
    prints = {d: fingerprint(t) for d, t, _ in texts()}
    expected = grouped(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in near_copies(docs).collect()}
    assert got == {d: (prints[d], expected[d]) for d in prints}
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(expected.values())


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_all_fingerprints_within_the_radius(spark, radius):
    rng = random.Random(radius)
    prints = {0, -1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(6):
            prints.add(value - 2 ** 64 if value >> 63 else value)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), radius).collect()
    close = lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= radius
    assert all(close(r.a, r.b) for r in links)
    pairs = {(r.a, r.b) for r in links} | {(r.b, r.a) for r in links}
    assert grouped(list(prints), lambda a, b: (a, b) in pairs) == grouped(list(prints), close)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = list(range(40))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 40)}, **{i: 100 for i in range(101, 140)}, 301: 300}


def line_rows() -> list[tuple]:
    """Invented documents that share lines in several spellings."""
    shared = ["All rights are reserved here", "A line of exactly 20", "Ünïcode Älso counts här ok"]
    rng = random.Random(5)
    rows = []
    for i in range(30):
        lines = [rng.choice([*shared, "short", "", f"own line number {i} of this text", "  " + shared[0].upper() + "\t"])
                 for _ in range(rng.randint(1, 8))]
        rows.append((i, "\n".join(lines)))
    return rows + [(50, None), (51, ""), (52, "\n\n"), (53, "\n".join([shared[0]] * 2000))]


def test_shared_lines_equal_brute_force(spark):
    def key(line: str) -> str:
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)

    where: dict[str, set] = {}
    for d, t in line_rows():
        for line in (t or "").split("\n"):
            where.setdefault(key(line), set()).add(d)
    expected = {}
    for d, t in line_rows():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(where[key(x)]) < 3 or d == max(where[key(x)])]
        expected[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    docs = spark.createDataFrame(line_rows(), "doc_id long, text string").selectExpr("*", "1 AS n_lines", "2 AS id")
    out = drop_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "id", "n_lines", "n_dropped", "kept_text"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in out.collect()} == expected
    plan = out._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("operator, left", [(exact_copies, 5), (near_copies, 5), (drop_shared_lines, 5),
                                            (drop_exact_copies, 2), (drop_near_copies, 4)])
def test_empty_tables_and_null_or_repeated_ids(spark, operator, left):
    """Rows of one id stay or go together; a row without an id comes first among copies."""
    schema = "doc_id long, text string"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    line = "same words in a long line"
    rows = [(None, line), (None, None), (1, line), (1, line), (2, line)]
    assert operator(spark.createDataFrame(rows, schema)).count() == left


def test_fingerprints_of_every_small_size(spark):
    rows = [(n, " ".join(f"w{i}" for i in range(n))) for n in [*range(8), 254, 255, 256, 257, 258, 700]]
    got = {r.doc_id: r.fingerprint % 2 ** 64 for r in fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {d: fingerprint(t) for d, t in rows}
