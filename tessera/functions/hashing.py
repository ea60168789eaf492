"""Seeded, partition-independent pseudo-random integers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def md5_uniform(seed: int, tag: str, *positions, high: int) -> Column:
    """``int(md5('seed:tag:p1:p2...')[:8], 16) % high`` for each row.

    The value depends only on the seed, the tag and the positions, never on
    how rows are partitioned, so a matrix is the same on any cluster.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in positions])
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(high).cast("long"))
