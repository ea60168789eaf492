"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def dot_product(a, b) -> Column:
    """Sum of ``a[k] * b[k]``; NULL when any term is NULL.

    Both arrays must have the same length; callers check widths first because
    ``zip_with`` pads the shorter one with NULL.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("long") * y.cast("long"))
    return F.aggregate(products, F.lit(0).cast("long"), lambda acc, p: acc + p)
