"""Spelling variants, resampling and token counts against plain computations."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import resampling, spelling_variants, token_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Invented texts: other scripts, marks that join the letter before, special strings, odd spaces, very long words.
PARTS = ["a", "b", " ", "  ", "\n", "'s", "'", "<|endoftext|>", "<|end", "1", "é", "é", "́", "中", "文", ".",
         "!", " ", "İ", "Σ", "각", "ᄀ", "ᅡ", "ᆨ", "<", "|", ">", "the", "　"]


def invented_words(rng: random.Random, n: int) -> list[str]:
    """Words of few letters with many neighbours one edit away."""
    out = ["".join(rng.choices("abé", k=rng.randint(7, 10))) for _ in range(n)]
    for word in list(out[:n // 3]):
        at = rng.randrange(len(word))
        out += [word[:at] + word[at + 1:], word[:at] + "ÿ" + word[at:], word[:at] + "x" + word[at + 1:]]
    return out


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def by_word(df) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("tile_words", [256, 8])
def test_variants_equal_comparing_all_words(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile_words)  # small tiles split into many blocks
    rng = random.Random(3)
    words = set(invented_words(rng, 300)) | {"z" * n for n in (7, 8, 70, 71, 73, 3000, 3001)}
    counts = {w: rng.choice([2, 3, 20, 30, 400, 5000]) for w in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert by_word(spelling_variants.spelling_variants(rows)) == plain_variants(counts)


def test_variants_of_documents(spark):
    rng = random.Random(4)
    words = invented_words(rng, 60)
    texts = [(i, " ".join(rng.choices(words, k=300)).title()) for i in range(20)]
    texts += [(20, None), (21, ""), (3, texts[3][1]), (22, "Größeres GRÖßERES größeres×größeres 1größeres中größeres"),
              (23, "word" * 20_000)]
    counts = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n", F.lit("own"))
    assert by_word(spelling_variants.document_variants(rows)) == plain_variants(counts)
    assert spelling_variants.document_variants(rows.limit(0)).collect() == []


def test_resampled_documents_equal_a_plain_computation(spark):
    rng = random.Random(5)
    vocabulary = ["Rain", "sun", "7", "ñandú", "wind", "snow", "ICE", "fog", "中文"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "sun-" * 50_000), (7, docs[7][1]), (403, "--- `{}")]
    target = ["sun wind sun, sun", None, "Wind?sun"]

    def found(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in
                            words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(found(text)[1])
    for text in target:
        t.update(found(text)[1])
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for doc, text in docs:
        n_words, buckets = found(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(buckets), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words >= 20))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    expected = [(*r[:4], i) for i, r in enumerate(fit[:len(fit) * 25 // 100], 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("own"))
    out = [tuple(r) for r in resampling.resample(
        table.repartition(5), spark.createDataFrame([(x,) for x in target], "text string")).collect()]
    assert sorted(r for r in out if r[4]) == sorted(expected)
    assert sorted(r[:4] for r in out) == sorted(r[:4] for r in rows)
    assert resampling.resample(table.limit(0), table.limit(0)).collect() == []


def test_ranks_are_exact_with_ties_and_repeated_rows(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1, 2, 2, 2, 50]), rng.choice([None, 4, 5, 6])) for _ in range(3000)]
    stored = spark.createDataFrame(rows, "score long, doc_id long").repartition(7).checkpoint()
    out = sorted((r.rank, r.score, r.doc_id) for r in resampling.ranked(stored, segments=9).collect())
    assert [r[0] for r in out] == list(range(1, 3001))
    assert [r[1:] for r in out] == sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or 0))


def test_chunks_give_the_tokens_of_the_whole_text():
    tokenizer = Tokenizer.from_file(WORDS)
    rng = random.Random(7)
    for turn in range(1500):
        parts = PARTS if turn % 2 else rng.sample(PARTS, 4)
        text = "".join(rng.choices(parts, k=rng.randint(1, 300)))
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_in_chunks(tokenizer, text, rng.choice([40, 64, 100]), rng.choice([4, 20, 33]), 18) == n


def test_token_counts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(WORDS)
    rng = random.Random(8)
    texts = [None, "", " ", "Same text.", "Same text.", "word, " * 30_000, "a" * 100_000, "中文。" * 20_000,
             *("".join(rng.choices(PARTS, k=n)) for n in (10, 400, 3000, 50_000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_bytes", F.lit("x"))
    expected = []
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 2048))
    assert sorted(tuple(r) for r in token_counts.count_tokens(table, WORDS).collect()) == expected
    assert token_counts.count_tokens(table.limit(0), WORDS).collect() == []
