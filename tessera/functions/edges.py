"""Edge-list line parsing: ``SOURCE DESTINATION [ignored...]`` split at single spaces."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_pieces(line) -> Column:
    """At most three pieces: source, destination and the unsplit rest."""
    return F.split(_col(line), " ", 3)


def is_edge(line) -> Column:
    """A line is an edge when it holds at least one space."""
    return F.instr(_col(line), " ") > 0


def edge_src(line) -> Column:
    return F.substring_index(_col(line), " ", 1)


def edge_dst(line) -> Column:
    rest = F.substr(_col(line), F.instr(_col(line), " ") + 1)
    return F.substring_index(rest, " ", 1)


def host_of(node) -> Column:
    """Text before the first '/', or the whole name when it has none."""
    return F.substring_index(_col(node), "/", 1)
