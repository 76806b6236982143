"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that counts and quantiles skip it as they skip NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(col: Column | str, decimals: int = 5) -> Column:
    """Round to the nearest multiple of 10**-decimals, ties to even.

    ``rint(x * 10**d) / 10**d`` rounds the scaled value half-even, which is the usual
    reading of "round to 5 places with ties to even" on doubles; ``bround(x, 5)``
    works on the decimal expansion instead and disagrees on binary near-ties.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def is_outlying(value: Column, lower: Column, upper: Column) -> Column:
    """Interquartile outlier test: NaN is outlying, NULL never is, fences are strict.

    Returns a non-NULL boolean. A NULL fence (no values to fence) flags only NaN.
    """
    strict = (value < lower) | (value > upper)
    return F.when(value.isNull(), F.lit(False)).when(F.isnan(value), F.lit(True)).otherwise(
        F.coalesce(strict, F.lit(False))
    )
