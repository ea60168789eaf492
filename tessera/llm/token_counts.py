"""Token counts of whole texts, with very long ones encoded in overlapping chunks.

A tokenizer that splits a text into words before it looks for tokens reads a text
from left to right: from a place where a word starts, only what follows matters.
So two chunks that both start a word at the same place agree from there on, and
the tokens of the first up to that place plus those of the second from there on
are the tokens of the text.  If no such place lies in the overlap, the overlap is
widened, at last to the whole chunk, which then grows.  Memory and time of a task
depend on the chunk, not on the document.

White space always ends a word, so ordinary texts are counted by their distinct
pieces between ASCII white space, each encoded once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from tokenizers import Tokenizer

MAX_PIECES = 1_000_000  # pieces a worker remembers before it starts afresh


class Chunk:
    """The tokens of ``text[start:stop]``, and the places where a word starts that shares no character with others."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, stop: int):
        self.start, self.stop = start, min(stop, len(text))
        encoding = tokenizer.encode(text[start:stop], add_special_tokens=False)
        self.n_tokens = len(encoding)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2) + start
        words = np.array(encoding.word_ids, np.int64)
        first = np.ones(len(words), bool)
        first[1:] = (words[1:] != words[:-1]) & (spans[1:, 0] >= spans[:-1, 1])
        self.words, self.word_tokens = spans[first, 0], np.flatnonzero(first)

    def tokens_before(self, place: int) -> int:
        """Number of tokens before the word that starts at ``place``."""
        return int(self.word_tokens[np.searchsorted(self.words, place)])


def stands_alone(char: str) -> bool:
    """Whether Unicode normalisation never merges ``char`` with what stands before it."""
    category = unicodedata.category(char)
    return category[0] in "PSNZ" or category in ("Lu", "Ll")


def common_word(text: str, left: Chunk, right: Chunk, after: int, margin: int) -> int | None:
    """The last place behind ``after`` where both chunks start a word that ``left`` read in full context."""
    shared = np.intersect1d(left.words, right.words)
    shared = shared[(shared > after) & (shared <= left.stop - margin)]
    return next((int(p) for p in shared[::-1] if stands_alone(text[p])), None)


def count_in_chunks(tokenizer: Tokenizer, text: str, size: int, overlap: int, margin: int) -> int:
    """Number of tokens of ``text``, of which no more than needed is encoded at once.

    ``margin`` characters before the end of a chunk are not trusted: a special
    string that begins there may be cut off.
    """
    total, counted, width = 0, 0, overlap
    left = Chunk(tokenizer, text, 0, size)
    while left.stop < len(text):
        right = Chunk(tokenizer, text, max(left.stop - width, counted), left.stop + size)
        place = common_word(text, left, right, counted, margin)
        if place is not None:
            total += left.tokens_before(place) - (left.tokens_before(counted) if counted else 0)
            left, counted, width = right, place, overlap
        elif left.stop - width > counted:
            width *= 2
        else:  # one word as long as the chunk
            left, width = Chunk(tokenizer, text, counted, 2 * left.stop - counted), overlap
    return total + left.n_tokens - (left.tokens_before(counted) if counted else 0)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048, chunk_chars: int = 1 << 15, overlap: int = 1 << 9) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_path`` names a ``tokenizer.json`` whose pre-tokenizer ends a word
    at white space and reads no text before a word.  Special strings inside texts
    count as the file says; no tokens are added around a text.  Texts of more
    than ``chunk_chars`` characters are encoded in chunks of that length.

    A NULL or empty text has no tokens, a NULL id stays NULL, repeated rows are
    counted one by one, and an empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"file": f.read()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in shared.value:  # a worker keeps what it has learnt for its later tasks
            tokenizer = Tokenizer.from_str(shared.value["file"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            longest = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
            shared.value.update(tokenizer=tokenizer, known={}, margin=longest + 3)
        tokenizer, known, margin = (shared.value[k] for k in ("tokenizer", "known", "margin"))
        for batch in batches:
            raws = batch.column(1).to_pylist()
            n_tokens = np.zeros(len(raws), np.int64)
            for start in range(0, len(raws), 500):
                pieces = {}
                for i, raw in enumerate(raws[start:start + 500], start):
                    text = raw.decode() if len(raw) > chunk_chars else ""
                    if len(text) > chunk_chars:
                        n_tokens[i] = count_in_chunks(tokenizer, text, chunk_chars, overlap, margin)
                    else:
                        pieces[i] = raw.split()
                if len(known) > MAX_PIECES:
                    known.clear()
                new = list(set(chain.from_iterable(pieces.values())) - known.keys())
                found = tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
                known.update(zip(new, map(len, found)))
                for i, parts in pieces.items():
                    n_tokens[i] = sum(map(known.__getitem__, parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, raws)), pa.int64()), pa.array(n_tokens),
                 pa.array(n_tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).mapInArrow(count, schema)
