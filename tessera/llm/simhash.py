"""Near-duplicate groups by SimHash, found by meeting in the middle.

A document's fingerprint has a bit set where over half of its shingle hashes
have it set.  To find all pairs within ``radius`` bits, every distinct
fingerprint is sent to all values within half the radius: two fingerprints that
close always share such a value.  The fingerprints meeting at one value are at
most as many as the values in such a ball, however many documents there are,
and each is linked to the nearest of them only, which keeps all of them
connected without forming every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tessera.llm.common import settled, stored
from tessera.llm.components import components
from tessera.session import shuffle_partitions

_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of ``hashes``; zero for none."""
    if not len(hashes):
        return 0
    counts = np.empty((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)  # a byte lane holds a sum of up to 255 bits
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, blocks)
        counts[:, shift] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def shingle_hashes(text: bytes, words: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z lower-cased; a shorter text is one run."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) per row; a text without words has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((majority_bits(shingle_hashes(t.as_py(), words)) for t in texts),
                                 np.uint64, len(texts))  # one text at a time outside the batch
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(compute, schema))


def _ball(bits: int) -> list[int]:
    """All 64-bit masks of up to ``bits`` set bits, as signed longs."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints reachable in steps of ``radius`` bits or fewer."""
    masks = F.array(*(F.lit(m).cast("long") for m in _ball((radius + 1) // 2)))
    # Dealt by number, so that merged partitions do not leave the many values to a few tasks.
    spread = prints.select("fingerprint").distinct().repartition(shuffle_partitions(prints.sparkSession), "fingerprint")
    sent = (spread.select("fingerprint", F.explode(masks).alias("mask"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"),
                    F.bit_count("mask").alias("flips")))
    nearest = F.min(F.struct("flips", "fingerprint")).over(Window.partitionBy("value"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near.fingerprint")))
    return (sent.withColumn("near", nearest)
            .where(F.col("near.fingerprint") != F.col("fingerprint")).where(distance <= radius)
            .select(F.col("fingerprint").alias("a"), F.col("near.fingerprint").alias("b")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links.  NULL and
    empty texts have fingerprint 0 and are linked like any other.  A component
    whose ids are all NULL has a NULL component.
    """
    prints = settled(fingerprints(docs, id_col, text_col, words))
    first = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = settled(components(near_links(first, radius)))
    member = (first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    member = settled(member)
    smallest = settled(member.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = settled(member.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    gone = (near_copies(docs, id_col, text_col, words, radius).where("doc_id <> component_id")
            .select(F.col("doc_id").alias(id_col)))
    return docs.join(stored(gone, "near-copies"), id_col, "left_anti").select(docs.columns)
