"""Pieces the operators share: byte-exact text expressions and lineage cuts."""

from __future__ import annotations

import string

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import checkpoint_root, scratch_path

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor never restarts the
    whole lineage, and a join sees a plain scan whose skewed partitions
    adaptive execution can split.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read back.

    Spark knows the size of such a table: it is broadcast in a join only while it
    is below the session's threshold, so that a large other side stays in place.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often lambdas inside ``use`` read it."""
    return F.get(F.transform(F.array(value), use), 0)
