"""Dense-vector arithmetic as native array expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean length of an array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null when either vector has zero length."""
    denom = norm(a) * norm(b)
    return F.when(denom != 0, dot(a, b) / denom)


def scale(a: Column, factor: Column) -> Column:
    """Multiply every element by ``factor``."""
    return F.transform(a, lambda x: x.cast("double") * factor.cast("double"))
