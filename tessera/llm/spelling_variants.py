"""Words that differ by one letter, found by comparing dense tiles of words.

Two words are one edit apart when their common prefix and their common suffix
together reach the length of the longer one less one letter.  One of the two then
spans half of the longer word, so words are dealt to tiles by both of their halves.
A tile holds some hundred words as a matrix of code points and compares all of them
with one another at once.  Words that share a very common half fill several tiles,
which are compared two by two in different tasks.  Tiles return each word's number
of near words and the most frequent of them, never the pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import settled, stored

TILE_WORDS = 256
SHORT = 32  # words with longer halves share tiles with halves of up to twice the length


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_letters: int = 7,
                min_count: int = 2, thinning: int = 31) -> DataFrame:
    """``word, n``: runs of Latin letters, A-Z lower-cased, with their number of occurrences.

    A run loses one letter wherever ``thinning`` divides the CRC-32 of
    ``id:run``, which gives every collection some slips of known origin; 0
    leaves all runs as they are.  Only words of ``min_letters`` letters and
    ``min_count`` occurrences are returned.
    """
    # Latin-1 has one byte for each of the letters; all other characters become "?".
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                runs = Counter(run.findall(text.encode("latin-1", "replace").lower()))
                if not thinning:
                    found.update(runs)
                    continue
                seed = zlib.crc32(f"{doc}:".encode())
                for word, n in runs.items():
                    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
                    if h % thinning == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                    found[word] += n
            words = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_letters]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()),
                                              pa.array([n for _, n in words], pa.int64())], ["word", "n"])

    return (docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def letters(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def common_run(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of leading code points that each row of ``left`` shares with each row of ``right``."""
    if max(left.max(initial=0), right.max(initial=0)) < 256:
        left, right = left.astype(np.uint8), right.astype(np.uint8)
    same = np.ones((len(left), len(right)), bool)
    length = np.zeros(same.shape, np.uint8 if left.shape[1] < 256 else np.int32)
    for a, b in zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)):
        same &= a[:, None] == b
        if not same.any():
            break
        length += same
    return length


def near_words(left: pd.DataFrame, right: pd.DataFrame, side: int) -> np.ndarray:
    """Which rows of ``left`` and ``right`` (``word, half``) differ by one edit and meet in this tile.

    Tiles of side 0 hold words by their first half, those of side 1 by their last.
    A pair that shares both halves counts on side 0 alone.
    """
    a, b = left["word"].tolist(), right["word"].tolist()
    na, nb = np.array(list(map(len, a))), np.array(list(map(len, b)))
    width = int(max(na.max(), nb.max()))
    prefix = common_run(letters(a, width), letters(b, width)).astype(np.int32)
    suffix = common_run(letters([w[::-1] for w in a], width), letters([w[::-1] for w in b], width))
    longer, half = np.maximum(na[:, None], nb), left["half"].to_numpy()[:, None]
    meet = (half == right["half"].to_numpy()) & (longer // 2 == half) & ((prefix >= half) == (side == 0))
    return meet & (prefix + suffix >= longer - 1) & (abs(na[:, None] - nb) <= 1) & (prefix < longer)


def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Each word's number of near words in the tile and the best of them.

    A tile is one block of words against itself, or two blocks against each other.
    """
    tile = tile.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    side, low, high = (tile[c].iat[0] for c in ("side", "low", "high"))
    first, second = tile[tile["block"] == low], tile[tile["block"] == high]
    if not len(first) or not len(second):
        return tile.iloc[:0].assign(n_near=0, form_n=0, form="")[["word", "n_near", "form_n", "form"]]
    near = near_words(first, second, side)
    out = []
    for rows, others, hit in ((first, second, near), (second, first, near.T))[:1 if low == high else 2]:
        n_near = hit.sum(axis=1)
        some = n_near > 0
        best = others.iloc[hit[some].argmax(axis=1)]  # rows are in order of preference
        out.append(pd.DataFrame({"word": rows["word"].to_numpy()[some], "n_near": n_near[some],
                                 "form_n": best["n"].to_numpy(), "form": best["word"].to_numpy()}))
    return pd.concat(out)


def tiles(words: DataFrame) -> DataFrame:
    """Every word once for each tile it takes part in."""
    n = F.char_length("word")
    halves = words.select("word", "n", F.explode(F.array_distinct(F.array(
        F.floor(n / 2).cast("int"), F.floor((n + 1) / 2).cast("int")))).alias("half"))
    sides = halves.select("*", F.posexplode(F.array(
        F.left("word", F.col("half")), F.right("word", F.col("half")))).alias("side", "part"))
    # Classes keep words of similar length together; there are at most some sixty.
    length = F.when(F.col("half") <= SHORT, F.col("half")).otherwise(
        SHORT + F.ceil(F.log2(F.col("half") / SHORT)).cast("int"))
    keyed = sides.withColumn("length", length)
    sizes = {r["length"]: (r["rows"], r["widest"]) for r in keyed.groupBy("length").agg(
        F.count(F.lit(1)).alias("rows"), F.max("half").alias("widest")).collect()}
    if not sizes:
        return keyed.select("word", "n", "half", "side", *(F.lit(0).alias(c) for c in (
            "length", "bucket", "block", "low", "high")))

    def per_length(value) -> Column:
        return F.element_at(F.create_map(*(F.lit(x) for k in sizes for x in (k, value(*sizes[k])))), F.col("length"))

    def room(widest: int) -> int:  # words in a tile, fewer if they are very long
        return max(1, min(TILE_WORDS, (1 << 20) // (2 * widest + 2)))

    keyed = keyed.withColumn("bucket", F.pmod(F.xxhash64("half", "part"), per_length(
        lambda rows, widest: -(-rows // room(widest)))))
    keyed = keyed.withColumn("room", per_length(lambda rows, widest: room(widest)))
    bucket = ["side", "length", "bucket"]
    crowded = stored(keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("rows"), F.first("room").alias("room"))
                     .where("rows > 4 * room").select(*bucket, F.ceil(F.col("rows") / F.col("room"))
                                                      .alias("blocks")), "crowded-tiles")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (keyed.join(crowded, bucket, "left")
             .withColumn("block", F.pmod(F.xxhash64("word"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    return dealt.select("word", "n", "half", "side", "length", "bucket", "block",
                        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word`` distinct, ``n``).

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them, the first in order if several are,
    provided it occurs at least ``times`` as often; else it and ``form_n`` are
    NULL.  ``root`` follows the forms from the word to the last.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that forms never lead back")
    words = settled(words.select("word", "n"))
    found = tiles(words).groupBy("side", "length", "bucket", "low", "high").applyInPandas(
        compare_tile, "word string, n_near long, form_n long, form string")
    own = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                       F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("minus"), "form")))
    merged = (own.unionByName(found.withColumn("n", F.lit(None).cast("long"))).groupBy("word")
              .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")))
    enough = -F.col("best.minus") >= times * F.col("n")
    judged = settled(merged.select("word", "n", "n_near", F.when(enough, F.col("best.form")).alias("form"),
                                   F.when(enough, -F.col("best.minus")).alias("form_n")))
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken; a form is many times as frequent, so there are few
        roots = settled(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left")
        if not longer.where("next IS NOT NULL").limit(1).count():
            break
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spelling_variants`` of the words of ``docs``, as ``count_words`` finds them.

    A NULL text has no words and a NULL id counts as an empty one.  Repeated
    rows count as often as they occur.  An empty table gives an empty result.
    """
    return spelling_variants(count_words(docs, id_col, text_col))
