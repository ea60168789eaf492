"""SentencePiece ids of texts and texts of ids, with words encoded along a shared trie.

A text is split into words, each marked with the spaces before it.  The distinct
words of a batch are sorted, which walks their trie depth-first: a word starts
from the forward states of the prefix it shares with the word before.  The state
of a prefix is its last piece.  A piece can follow another only if the merges of
the vocabulary leave the two apart, and exactly one piece can end each prefix,
so the path found is the vocabulary's own encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F, types as T

MARK = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MAX_WORDS = 1_000_000  # words a worker remembers before it starts afresh


class Pieces:
    """A merge vocabulary with byte fallback, read from a SentencePiece model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        skipped = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not skipped[i]}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.plain = [self.model.id_to_piece(i).replace(MARK, " ").encode() if not skipped[i] else b""
                      for i in range(size)]
        for b, i in enumerate(self.bytes):
            self.plain[i] = bytes([b])
        self.longest = max(map(len, self.ids), default=1)
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}  # the ids of a word as 32-bit integers

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best neighbours, the first of equals, are merged until none can be."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left`` and ``right`` from their characters ends in the two (or in ``right`` alone)."""
        found = self.apart.get((left, right))
        if found is None:
            found = self.apart[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def encode_words(self, words: list[str]) -> None:
        """Add the ids of ``words``, which are sorted, to ``known``."""
        last: list[str] = [""]  # the last piece of every prefix of the word before
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = word[start:end]
                    if (piece in self.ids or start == end - 1) and self.stay_apart(last[start], piece):
                        last.append(piece)
                        break
            self.known[word] = self.path(word, last)
            before = word

    def path(self, word: str, last: list[str]) -> bytes:
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return array("i", chain.from_iterable(map(self.piece_ids, reversed(out)))).tobytes()

    def piece_ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.bytes[b] for b in piece.encode()]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        split = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        self.encode_words(sorted(set(chain.from_iterable(split)) - self.known.keys()))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of ``ids``, without the space that stands before every text."""
        return b"".join(map(self.plain.__getitem__, ids))[1:]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``doc_id, ids`` per row of ``docs``; a NULL or empty text has no ids.

    With ``decode`` the ids are decoded again, and ``same_text`` tells whether
    that gives the text, a NULL one taken as empty.
    """
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "pieces" not in shared.value:  # a worker keeps what it has learnt for its later tasks
            shared.value["pieces"] = Pieces(shared.value["model"])
        pieces = shared.value["pieces"]
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part.column(1).to_pylist()
                ids = pieces.encode(texts)
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
                if decode:
                    columns["same_text"] = pa.array([pieces.decode(i.tolist()) == t.encode() for i, t in zip(ids, texts)],
                                                    pa.bool_())
                yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           *[T.StructField("same_text", T.BooleanType())] * decode])
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(encode, schema))


def decode_ids(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, text`` per row of ``encoded``; NULL or no ids give an empty text."""
    with open(model_path, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [processor.decode(ids) if ids else "" for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = T.StructType([T.StructField("doc_id", encoded.schema[id_col].dataType),
                           T.StructField("text", T.StringType())])
    return (encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
            .mapInArrow(decode, schema))
