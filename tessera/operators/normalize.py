"""Case- and form-insensitive tokens: NFKC, white-space runs, edge punctuation, full case folding.

Spark has no Unicode normalisation or full case folding, so that step runs in
Python, vectorised over Arrow batches.  It only sees distinct raw pieces:
lines are first split in the JVM at white space that normalisation cannot
change into anything else, identical pieces are counted there, and Python
normalises each distinct piece once.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JVM pre-split: characters that are white space to Python's str.split() and
# that NFKC maps to white space.  Pieces are split again in Python, so this
# set only has to be a subset of Python's white space.
_JVM_SPACES = "[ \\t\\n\\r\\x{0B}\\x{0C}\\x{A0}\\x{3000}]+"

_PUNCT = "".join(ch for ch in map(chr, range(sys.maxunicode + 1))
                 if unicodedata.category(ch).startswith("P"))


def normalise_piece(piece: str) -> list[str]:
    """NFKC, split at white-space runs, strip edge punctuation, case-fold, drop empties."""
    out = []
    for part in unicodedata.normalize("NFKC", piece).split():
        word = part.strip(_PUNCT).casefold()
        if word:
            out.append(word)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def _normalise(pieces: pd.Series) -> pd.Series:
    return pieces.map(normalise_piece)


def casefolded_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    raw = (lines.select(F.explode(F.split(F.col(line_col), _JVM_SPACES, -1)).alias("piece"))
           .where(F.col("piece") != "")
           .groupBy("piece").agg(F.count(F.lit(1)).alias("n")))
    return (raw.select(F.explode(_normalise("piece")).alias("word"), "n")
            .groupBy("word").agg(F.sum("n").alias("count")))
