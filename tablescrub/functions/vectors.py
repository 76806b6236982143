"""Vector arithmetic on ``array<double>`` columns with higher-order functions.

These stay inside the JVM (no Python UDF), so they pipeline with whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared coordinate differences of two equal-length arrays."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def euclidean_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length arrays."""
    return F.sqrt(squared_distance(a, b))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays."""
    prods = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
