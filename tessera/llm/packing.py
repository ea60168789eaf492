"""Packing of documents into fixed-length token sequences, with certified bin counts.

Documents are dealt to groups of bounded size and packed by best-fit decreasing.
A lower bound from dual feasible functions certifies a group that used as few
sequences as any packing could.  The documents of sequences that still have room
are then exchanged between groups and packed again, in ever fewer groups, until
a round no longer saves a sequence.  Only lengths travel; texts are read once.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F, types as T
from tokenizers import Tokenizer

from tessera.llm.common import settled

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 19  # characters; the split pattern gives up on about a million spaces in a row


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_bpe(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoder that a byte-level BPE ``tokenizer.json`` describes, its special tokens included."""
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[ch] for ch in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer of the file, which neither cuts nor pads a text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The token ids of every document, then ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, on request, ``ids``.
    Only a longer document is cut; all its pieces but the first are full.  Very
    long texts take a slower encoder, which runs of white space of any length do
    not stop.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType
    fields = [T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, patient = byte_bpe(spec.value), None
        for batch in batches:
            rows, arrays = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                if len(text) < LONG_TEXT:
                    ids = encoder.encode(text, allowed_special="all")
                else:
                    patient = patient or plain_tokenizer(spec.value)
                    ids = patient.encode(text, add_special_tokens=False).ids
                ids = np.array([*ids, end_id], "<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start:start + capacity] if piece else ids[:first]
                    rows.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        arrays.append(part.astype(np.int32))
            at, *columns = zip(*rows) if rows else [()] * 5
            out = [batch.column(0).take(pa.array(at, pa.int32())),
                   *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))]
            if with_ids:
                out.append(pa.array(arrays, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(out, [f.name for f in fields])

    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(cut, T.StructType(fields)))


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    length = np.arange(capacity + 1)
    best = 0
    # Lengths over capacity - small fill a sequence alone; those under small may fit anywhere.
    count_to, sum_to = np.cumsum(counts), np.cumsum(counts * length)
    small = np.arange(0, capacity // 2 + 1)
    middle = sum_to[capacity - small] - np.where(small > 0, sum_to[small - 1], 0)
    best = int((-(-(middle + capacity * (count_to[-1] - count_to[capacity - small])) // capacity)).max())
    # Rounding to multiples of 1/k, exact multiples of 1/(k+1) as they are.
    for k in range(1, 20):
        scaled = (k + 1) * length
        value = np.where(scaled % capacity == 0, length * k, scaled // capacity * capacity)
        best = max(best, int(-(-int((counts * value).sum()) // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per length its bin and its place there, and the room left in each bin."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r free places
    free: list[int] = []
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], places[i] = b, capacity - room
        free[b] = room - length
        if free[b]:
            with_room[free[b]].append(b)
            rooms |= 1 << free[b]
    return bins, places, np.array(free, np.int64)


def pack(items: DataFrame, capacity: int = 2048, group_items: int = 1 << 14) -> DataFrame:
    """``key, sequence_id, offset`` for every row of ``items`` (``key`` unique, ``length`` 1 to capacity)."""

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        lengths = group["length"].to_numpy()
        bins, places, free = best_fit_decreasing(lengths, capacity)
        loose = free > 0
        if len(free) == bins_needed(lengths, capacity):  # certified: only its emptiest sequence may still gain
            loose = np.arange(len(free)) == int(free.argmax()) if loose.any() else loose
        return pd.DataFrame({"key": group["key"], "length": lengths, "part": group["part"], "bin": bins,
                             "offset": places, "loose": loose[bins]})

    full = items.where(F.col("length") >= capacity).select(
        "key", F.struct(F.lit(-1).alias("round"), F.lit(0).cast("long").alias("part"), F.col("key").alias("bin"))
        .alias("sequence"), F.lit(0).cast("long").alias("offset"))
    left = items.where(F.col("length") < capacity).select("key", "length")
    done, before, n, turn = [full], None, left.count(), 0
    while n:
        groups = -(-n // group_items)
        packed = settled(left.withColumn("part", F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(groups)))
                         .groupBy("part").applyInPandas(
                             pack_group, "key long, length long, part long, bin long, offset long, loose boolean"))
        opened = F.col("offset") == 0
        bins, open_bins, n = packed.agg(
            F.count_if(opened), F.count_if(opened & F.col("loose")), F.count_if("loose")).first()
        named = packed.withColumn("sequence", F.struct(F.lit(turn).alias("round"), "part", "bin"))
        if before is not None and bins >= before[0]:
            done.append(before[1])
            break
        done.append(named.where("NOT loose").select("key", "sequence", "offset"))
        before = open_bins, named.where("loose").select("key", "sequence", "offset")
        left, turn = packed.where("loose").select("key", "length"), turn + 1
        if groups == 1 or not n:
            done.append(before[1])
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    # Rounds, groups and bins take their own bits; a full piece is its own sequence.
    number = (F.when(F.col("sequence.round") < 0, -F.col("sequence.bin") - 1)
              .otherwise(F.col("sequence.round") * (1 << 56) + F.col("sequence.part") * (1 << 20)
                         + F.col("sequence.bin")))
    return out.select("key", number.alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    The columns before are those of ``token_pieces``.  A NULL text is empty and
    holds ``end_id`` alone.  Repeated rows are packed as often as they occur.
    """
    pieces = settled(token_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id, with_ids))
    keyed = pieces.withColumn("key", F.monotonically_increasing_id())  # stored rows keep their order
    return keyed.join(pack(keyed.select("key", "length"), capacity), "key").drop("key")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, doc_ids, ids``: the token ids of each packed sequence in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))
