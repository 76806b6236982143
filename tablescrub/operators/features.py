"""Feature preparation: min-max scaling, vector assembly and layout-independent sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.numeric import nan_to_null, round_half_even
from tablescrub.functions.text import quote_ident


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of every column over its non-NULL, non-NaN values, in one pass.

    Returns a small dict (two numbers per column) on the driver.
    """
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(quote_ident(c)).cast("double"))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in columns}


def scaled(col: Column, lo: float | None, hi: float | None, decimals: int = 5) -> Column:
    """(x - lo) / (hi - lo), 0.5 for a constant column, rounded half-even; NULL for NULL/NaN.

    Values outside [lo, hi] are not clipped (new data scaled with old ranges).
    """
    x = nan_to_null(col.cast("double"))
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        value = F.when(x.isNotNull(), F.lit(0.5))
    else:
        value = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return round_half_even(value, decimals)


def min_max_scale(
    df: DataFrame,
    columns: Sequence[str],
    decimals: int = 5,
    suffix: str = "_scaled",
    keep: Sequence[str] = (),
    ranges: dict[str, tuple[float | None, float | None]] | None = None,
) -> DataFrame:
    """Scale each column to [0, 1] by its minimum and maximum, as ``<column><suffix>``.

    One aggregation finds all ranges; the scaling itself is a projection that stays in
    generated code. ``keep`` lists the columns carried through unchanged.
    """
    ranges = ranges or column_ranges(df, columns)
    return df.select(
        *[F.col(quote_ident(k)) for k in keep],
        *[scaled(F.col(quote_ident(c)), *ranges[c], decimals=decimals).alias(f"{c}{suffix}") for c in columns],
    )


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all non-NULL and not NaN."""
    cond = None
    for c in columns:
        v = F.col(quote_ident(c))
        ok = v.isNotNull() & ~F.isnan(v.cast("double"))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
    features: str = "features",
    keep: Sequence[str] = (),
) -> DataFrame:
    """(id, features array<double>, keep...) from scalar columns, in the given order."""
    return df.select(
        F.col(quote_ident(id_col)),
        F.array(*[F.col(quote_ident(c)).cast("double") for c in columns]).alias(features),
        *[F.col(quote_ident(k)) for k in keep],
    )


def scaled_features(
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
    decimals: int = 5,
    features: str = "features",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, tuple[float | None, float | None]]]:
    """Complete rows with their min-max scaled vector, and the ranges used.

    Rows with a NULL or NaN in any column are left out, and the ranges are taken over
    the complete rows only.
    """
    complete = complete_rows(df, columns)
    ranges = column_ranges(complete, columns)
    out = complete.select(
        F.col(quote_ident(id_col)),
        F.array(*[scaled(F.col(quote_ident(c)), *ranges[c], decimals=decimals) for c in columns]).alias(features),
        *[F.col(quote_ident(k)) for k in keep],
    )
    return out, ranges


def keyed_fraction(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    h = F.xxhash64(key, F.lit(int(seed)).cast("long"))
    # 53 low bits of the hash as a uniform fraction.
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def keyed_sample(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Bernoulli sample deciding each row by a hash of its key and the seed.

    Unlike ``DataFrame.sample``, the choice does not depend on partitioning, file layout
    or the other rows: the same key and seed are kept or dropped everywhere.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    return df.where(keyed_fraction(F.col(quote_ident(key)), seed) < F.lit(float(rate)))
