"""Column expressions shared by the operators; all run inside the JVM."""

from tessera.functions.text import (split_pieces, tokens, python_str_repr, pair_line,
                                    is_blank_spaces, is_blank_unicode, code_points)
from tessera.functions.edges import edge_pieces, is_edge, edge_src, edge_dst, host_of
from tessera.functions.hashing import md5_uniform
from tessera.functions.arrays import dot_product

__all__ = ["split_pieces", "tokens", "python_str_repr", "pair_line", "is_blank_spaces",
           "is_blank_unicode", "code_points", "edge_pieces", "is_edge", "edge_src", "edge_dst",
           "host_of", "md5_uniform", "dot_product"]
