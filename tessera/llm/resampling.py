"""Documents drawn so that their words resemble a target collection.

Every document gets the mean gain of its features, words and word pairs hashed
into buckets, and a random summand that depends on its id.  Drawing the highest
sums is drawing without replacement in proportion to the exponential of the
weight.  The exact order comes from sorting by regular sampling: every task sorts
its run and gives every so manieth row; these rows give the limits between
segments; runs are exchanged by segment and merged there; the sizes of the
segments before it turn a row's place in its segment into its rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tessera.llm.common import settled
from tessera.session import shuffle_partitions

# Words are runs of a-z, 0-9 and all characters beyond ASCII: every other byte becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 ``text``, and the buckets of its words and of its pairs of neighbours."""
    words = text.translate(WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    single = list(map(zlib.crc32, words))
    pairs = map(zlib.crc32, map(b" ".__add__, islice(words, 1, None)), single)
    hashes = np.fromiter(single, np.int64, len(words)), np.fromiter(pairs, np.int64, max(len(words) - 1, 0))
    return len(words), np.concatenate(hashes) % buckets


def feature_counts(texts: DataFrame, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(features(text, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = (texts.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
              .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():  # at most one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target over source, rounded down."""
    t_all, s_all = int(target.sum()) + len(target), int(source.sum()) + len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def chance(seed: int, doc_id: object) -> int:
    """Thousandths of a Gumbel number that depends on ``seed`` and ``doc_id`` alone, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 7, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n_words, found = features(text, len(gains))
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((n_words, len(found), weight, weight + chance(seed, doc_id)))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *(
        T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight", "score"))])
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).mapInArrow(score, schema)


def ranked(rows: DataFrame, segments: int | None = None, samples: int = 32) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest ``score``, ties to the smaller ``doc_id``.

    ``rows`` must be stored, so that they come back in the same order.  Equal
    rows get ranks of their own.  At most ``samples`` rows per segment and one
    per task reach the driver.
    """
    segments = segments or shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    order = F.col("score").desc(), F.col("doc_id").asc_nulls_first(), F.col("place").asc()
    every = max(1, rows.count() // (segments * samples))
    # The lower 33 bits of the id number the rows of a task.
    runs = rows.select("score", "doc_id", "place").sortWithinPartitions(*order)
    sampled = (runs.withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
               .where(F.col("at") % every == every // 2).drop("at").collect())

    def key(score: int, doc_id: object, place: int) -> tuple:
        return -score, (doc_id is not None, doc_id), place

    sampled = sorted(key(*r) for r in sampled)
    limits = [sampled[len(sampled) * i // segments] for i in range(1, segments)] if sampled else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(key, *(batch[c].to_pylist() for c in ("score", "doc_id", "place")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([bisect_right(limits, k) for k in keys],
                                                                       pa.int32())], [*batch.schema.names, "segment"])

    dealt = settled(rows.mapInArrow(deal, T.StructType([*rows.schema.fields, T.StructField(
        "segment", T.IntegerType())])))
    sizes = dict(dealt.groupBy("segment").count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(segments))]).tolist()
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    offset = F.get(F.array(*map(F.lit, before)), F.col("segment")).cast("long")
    return dealt.withColumn("rank", offset + place).drop("segment", "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
             seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    ``percent`` of the documents with ``min_words`` words or more are drawn and
    ranked from 1; ``rank`` is NULL for all others.  ``target`` needs only its
    text column.

    A NULL or empty text has no features and weight 0; a NULL id counts as an
    empty one and goes first in ties.  Repeated rows take part one by one.  An
    empty ``target`` leaves every bucket with its smoothed share; an empty
    ``docs`` gives an empty result.
    """
    gains = bucket_gains(feature_counts(docs, buckets, text_col), feature_counts(target, buckets, text_col))
    scored = settled(score_documents(docs, gains, seed, id_col, text_col))
    fit = F.col("n_words") >= min_words
    quota = scored.where(fit).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = F.when(F.col("rank") <= quota, F.col("rank")).alias("rank")
    return (ranked(scored.where(fit)).select(*columns, drawn)
            .unionByName(scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank"))))
