"""Themes that invented files were built from are found again."""

import random
from collections import Counter

from tessera.operators.themes import file_words, themes

SUBJECTS = {"sea": "harbour wave ship anchor sailor tide gull reef".split(),
            "oven": "flour butter dough yeast sugar crust cream spice".split(),
            "chess": "knight bishop pawn castle gambit queen checkmate board".split()}


def test_planted_themes_are_found_again(spark):
    rng = random.Random(2)
    common = [f"filler{c}" for c in "abcdef"]
    rows = []
    for i in range(90):
        subject = list(SUBJECTS)[i % 3]
        for _ in range(4):
            rows.append((f"{subject}-{i}", " ".join(rng.choices(SUBJECTS[subject], k=8) + rng.choices(common, k=3))))
    rows += [("empty", "  12 --"), ("mixed", " ".join(SUBJECTS["sea"] * 3 + SUBJECTS["oven"] * 3))]
    files = file_words(spark.createDataFrame(rows, "path string, line string"))
    found = themes(files, n_themes=3, max_share=0.5, keywords=6).collect()
    mix: dict[str, dict] = {}
    for r in found:
        mix.setdefault(r.path, {})[r.theme] = r.share
    assert len(mix) == 92 and all(len(m) == 3 and abs(sum(m.values()) - 1) < 1e-9 for m in mix.values())
    main = {path: max(m, key=m.get) for path, m in mix.items()}
    theme_of = {s: Counter(t for p, t in main.items() if p.startswith(s)).most_common(1)[0] for s in SUBJECTS}
    assert len({t for t, _ in theme_of.values()}) == 3 and all(n >= 28 for _, n in theme_of.values())
    keywords = {r.theme: set(r.keywords) for r in found}
    assert all(len(keywords[t] & set(SUBJECTS[s])) >= 5 for s, (t, _) in theme_of.items())
    assert mix["mixed"][theme_of["chess"][0]] < 0.2


def test_no_files_give_no_rows(spark):
    assert themes(spark.createDataFrame([], "path string, words array<string>")).collect() == []
