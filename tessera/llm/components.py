"""Connected components of an undirected graph by alternating star contraction.

Every round hangs each node's neighbours on the smallest node in reach, first
those above it and then those below.  The links end as stars around the smallest
node of each component after a logarithmic number of rounds.  Minima are
aggregated before each shuffle and joined back to stored tables, so a node with
very many links is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import settled


def _hang(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``: the smallest of a and all its b."""
    least = settled(links.groupBy("a").agg(F.min("b").alias("m"))
                    .select("a", F.least("a", "m").alias("least")))
    return links.join(least, "a")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns a, b) but the smallest of each component.

    ``component`` is the smallest node reachable.  Direction, repeats and
    self-links do not matter.
    """
    stars = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    before = _fingerprint(stars)
    while before[0]:
        both = settled(stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        large = settled(_hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .distinct())
        hung = _hang(large)
        stars = settled(hung.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")).select("link.a", "link.b").where("a <> b").distinct())
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
