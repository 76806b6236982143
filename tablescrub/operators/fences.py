"""Interquartile fences and the outlier tests built on them.

Q1 and Q3 are exact discrete quartiles (ranks ceil(n/4) and ceil(3n/4) of the non-NULL,
non-NaN values); the fences lie ``factor`` interquartile ranges beyond them. A value is
outlying when it is NaN or strictly outside its fences; a value on a fence is not, and
NULL never is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.numeric import is_outlying, nan_to_null
from tablescrub.functions.text import quote_ident
from tablescrub.operators.quantiles import (
    DEFAULT_ACCURACY,
    DEFAULT_MAX_CANDIDATES,
    _null_safe_join,
    discrete_quantiles,
)
from tablescrub.session import broadcast_if_small, cut_lineage

def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, value) with one row per input row and column; NaN becomes NULL.

    A narrow step (no shuffle): each row fans out to len(columns) rows in the same task.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(quote_ident(c)).cast("double")).alias("value"))
            for c in columns
        ]
    )
    return df.select(*[F.col(quote_ident(b)) for b in by], F.inline(pairs))


def _fence_columns(q1: Column, q3: Column, factor: float) -> list[Column]:
    iqr = q3 - q1
    return [
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(factor) * iqr).alias("lower"),
        (q3 + F.lit(factor) * iqr).alias("upper"),
    ]


def iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    factor: float = 1.5,
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
) -> DataFrame:
    """Exact fences per group and column: (by..., column_name, n, q1, q3, lower, upper).

    Every group appears with every column; a group with no values in a column gets n = 0
    and NULL quartiles and fences.
    """
    long = to_long(df, columns, by)
    keys = list(by) + ["column_name"]
    q = discrete_quantiles(long, keys, "value", [0.25, 0.75], accuracy, max_candidates)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    out = q.select(
        *[F.col(quote_ident(k)) for k in keys],
        F.col("n"),
        *_fence_columns(F.col("q0"), F.col("q1"), factor),
    )
    return out if by else out.orderBy(order)


def approx_iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    factor: float = 1.5,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Fences from quartile sketches in a single aggregation: rank error at most n/accuracy.

    The quartiles are data values within that rank error; n is exact.
    """
    long = to_long(df, columns, by)
    keys = [F.col(quote_ident(k)) for k in list(by) + ["column_name"]]
    agg = long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("__q"),
    )
    q1 = F.when(F.col("n") > 0, F.col("__q")[0])
    q3 = F.when(F.col("n") > 0, F.col("__q")[1])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    out = agg.select(*keys, "n", *_fence_columns(q1, q3, factor))
    return out if by else out.orderBy(order)


def fences_wide(fences: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per group with ``<column>__lower`` and ``<column>__upper`` for every column."""
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"{c}__lower"))
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"{c}__upper"))
    if by:
        return fences.groupBy(*[F.col(quote_ident(b)) for b in by]).agg(*aggs)
    return fences.agg(*aggs)


def flag_outliers(
    df: DataFrame,
    columns: Sequence[str],
    fences: DataFrame,
    by: Sequence[str] = (),
    side: str = "both",
) -> DataFrame:
    """Add ``outlying_columns`` (names in the given order) and ``n_outlying`` to every row.

    Ungrouped fences are one row per column, so they are collected and inlined as
    literals. Grouped fences are joined on the group keys (NULL matching NULL): their
    table has one row per group and is broadcast if counted rows allow it, so a group
    with most of the rows stays spread out.
    """
    if side not in ("both", "upper", "lower"):
        raise ValueError("side must be 'both', 'upper' or 'lower'")
    if not by:
        rows = {r["column_name"]: (r["lower"], r["upper"]) for r in fences.collect()}
        bounds = {
            c: (F.lit(rows.get(c, (None, None))[0]).cast("double"), F.lit(rows.get(c, (None, None))[1]).cast("double"))
            for c in columns
        }
        base = df
    else:
        wide = broadcast_if_small(cut_lineage(fences_wide(fences, columns, by), reuse_input=False), 100_000)
        base = _null_safe_join(df, wide, by, "left")
        bounds = {c: (F.col(f"{c}__lower"), F.col(f"{c}__upper")) for c in columns}

    flags, counted = [], F.lit(0)
    for c in columns:
        lo, hi = bounds[c]
        if side == "upper":
            lo = F.lit(None).cast("double")
        elif side == "lower":
            hi = F.lit(None).cast("double")
        outlying = is_outlying(F.col(quote_ident(c)).cast("double"), lo, hi)
        flags.append(F.when(outlying, F.lit(c)))
        counted = counted + F.when(outlying, 1).otherwise(0)
    # Counted apart from the names, so that a filter on the count builds no array for each row.
    names = F.filter(F.array(*flags), lambda x: x.isNotNull())
    out = base.withColumns({"outlying_columns": names, "n_outlying": counted})
    if by:
        out = out.drop(*[f"{c}__lower" for c in columns], *[f"{c}__upper" for c in columns])
    return out


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    fences: DataFrame | None = None,
    by: Sequence[str] = (),
    how: str = "any",
    side: str = "both",
    factor: float = 1.5,
) -> DataFrame:
    """Rows outlying in any (or all) of ``columns``, with their outlying column names."""
    if fences is None:
        fences = iqr_fences(df, columns, by=by, factor=factor)
    flagged = flag_outliers(df, columns, fences, by=by, side=side)
    if how == "any":
        return flagged.where(F.col("n_outlying") > 0)
    if how == "all":
        return flagged.where(F.col("n_outlying") == len(columns))
    raise ValueError("how must be 'any' or 'all'")


def drop_outliers(df: DataFrame, outliers: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose id is not among ``outliers`` (a left anti join on the id)."""
    return df.join(outliers.select(F.col(quote_ident(id_col))).distinct(), id_col, "left_anti")
