"""Exact duplicate removal with a two-pass Bloom filter.

Texts are equal when they are identical without ASCII white space.  The first
pass over the text keys marks filter slots hit once and slots hit again; a key
all of whose slots were hit again may be repeated.  The second pass sends only
those rows through a shuffle, where the full digest decides.  All other rows
are unique for certain and pass straight through.

The filter has a bounded size.  Past the number of rows it can tell apart, more
unique rows take the shuffle; the result stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from tessera.llm.common import SPACES, settled, stored

CHUNK = 1 << 13  # filter slots merged together; small, so that a batch of many tasks' chunks stays small


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id as ``doc_id``, ``text_sha256`` of the text without white space, ``n_chars``."""
    spaces = SPACES.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            shas = [hashlib.sha256(t.translate(None, spaces)).hexdigest()
                    for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shas, pa.string()), pc.utf8_length(texts).cast(pa.int64())],
                ["doc_id", "text_sha256", "n_chars"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("text_sha256", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(digest, schema))


def _slots(shas: pa.Array, slots: int) -> np.ndarray:
    """Two filter slots per digest, one in each half of the filter."""
    words = np.frombuffer(bytes.fromhex("".join(shas.to_pylist())), "<u8").reshape(-1, 4)
    half = np.uint64(slots // 2)
    return np.stack([words[:, 0] % half, words[:, 1] % half + half]).astype(np.int64)


def repeated_slots(keys: DataFrame, slots: int) -> bytes:
    """The filter's slots that at least two rows hit, as a bitmap of ``slots`` bits."""
    width = min(slots, CHUNK)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(slots, np.uint8)
        for batch in batches:
            if batch.num_rows:
                slot, n = np.unique(_slots(batch.column(0), slots), return_counts=True)
                hits[slot] = np.minimum(hits[slot] + np.minimum(n, 2), 2)
        hits = hits.reshape(-1, width)
        used = np.flatnonzero(hits.any(axis=1))
        for start in range(0, len(used), 1024):
            chunks = used[start:start + 1024]
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(chunks, pa.int32()),
                "once": pa.array([np.packbits(hits[c] > 0).tobytes() for c in chunks], pa.binary()),
                "again": pa.array([np.packbits(hits[c] > 1).tobytes() for c in chunks], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for chunk, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = np.frombuffer(once, np.uint8), np.frombuffer(again, np.uint8)
                if chunk in chunks:
                    before, twice = chunks[chunk]
                    once, again = before | once, twice | again | (before & once)
                chunks[chunk] = once, again
        for chunk, (_, again) in chunks.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()),
                                              "again": pa.array([again.tobytes()], pa.binary())})

    merged = (keys.select("text_sha256").mapInArrow(mark, "chunk int, once binary, again binary")
              .repartition("chunk").mapInArrow(merge, "chunk int, again binary"))
    size = width // 8
    out = bytearray(slots // 8)
    for row in merged.collect():  # the filter itself, never larger than its bounded size
        out[row.chunk * size:(row.chunk + 1) * size] = row.again
    return bytes(out)


def possibly_repeated(keys: DataFrame, max_slots: int = 1 << 27) -> DataFrame:
    """``keys`` with ``maybe``: false where no other row can have the same text."""
    slots = min(max_slots, 1 << max(16, (16 * keys.count()).bit_length()))
    bitmap = keys.sparkSession.sparkContext.broadcast(repeated_slots(keys, slots))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            slot = _slots(batch.column("text_sha256"), slots)
            hit = (again[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1
            yield batch.append_column("maybe", pa.array(hit.all(axis=0)))

    return keys.mapInArrow(test, T.StructType([*keys.schema.fields, T.StructField("maybe", T.BooleanType())]))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_slots: int = 1 << 27) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the most characters stays, then the one with
    the smallest id.  NULL texts are empty and equal to each other.  Rows that
    share an id stay or go together; a NULL id sorts before all others.
    """
    marked = settled(possibly_repeated(settled(text_keys(docs, id_col, text_col)), max_slots))
    maybe = marked.where("maybe").select("doc_id", "text_sha256", "n_chars")
    groups = settled(maybe.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_chars")).alias("longest"), "doc_id")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
        .select("text_sha256", F.col("first.doc_id").alias("keep_id"), "group_size"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    repeated = (maybe.join(groups, "text_sha256")
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(columns))
    single = (marked.where("NOT maybe").withColumn("keep_id", F.col("doc_id"))
              .withColumn("group_size", F.lit(1).cast("long"))
              .withColumn("kept", F.lit(True)).select(columns))
    return single.unionByName(repeated)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; columns as they came."""
    gone = exact_copies(docs, id_col, text_col).where("NOT kept").select(F.col("doc_id").alias(id_col))
    return docs.join(stored(gone, "exact-copies"), id_col, "left_anti").select(docs.columns)
