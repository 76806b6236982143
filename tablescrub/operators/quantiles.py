"""Exact discrete quantiles that scale to groups larger than one task's memory.

The discrete quantile at probability p of n values is the value at rank ceil(p*n) in
ascending order (1-based): always an actual data value, never interpolated.

A buffer-holding aggregate (``percentile_disc``) keeps every distinct value of a group
in one task, which fails when a few groups cover most of a huge table. Instead:

1. One aggregation (partial, map-side) counts each group and builds a quantile sketch
   (``percentile_approx``) whose rank error is bounded by n/accuracy. The sketch gives a
   bracket [lo, hi] around each wanted rank.
2. One pass classifies every value against its brackets: values below a bracket are only
   counted; values inside are kept as (value, count). Both collapse map-side, so the
   shuffle carries about n/accuracy candidates per group, not n values.
3. The bracket is checked: rows below < rank <= rows below + rows inside. Inside a
   valid bracket a window's running count finds the exact value.
4. A bracket that still holds too many distinct values is narrowed by a sketch over just
   its rows (a grid of percentiles), and steps 2-3 repeat. A bracket that fails the
   check falls back to the group's [min, max], which always holds the rank.

The result is exact; the sketch only decides how much work the exact step does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescrub.functions.text import quote_ident
from tablescrub.session import cut_lineage

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_CANDIDATES = 1_000_000
_GRID = 1000
MAX_BROADCAST_BRACKETS = 100_000


def _keys(keys: Sequence[str]) -> list:
    return [F.col(quote_ident(k)) for k in keys]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL (a NULL label is a group of its own)."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[quote_ident(k)].eqNullSafe(renamed[quote_ident(f"__r_{k}")])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def discrete_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
) -> DataFrame:
    """Exact discrete quantiles of ``value`` per group of ``keys``.

    ``value`` must be a numeric column; NULL is skipped (callers turn NaN into NULL
    first). Returns one row per group: keys, ``n`` (non-NULL count) and ``q0, q1, ...``
    for ``probs`` in order, NULL when n = 0. The result reads only checkpointed tables,
    so reusing it does not rescan the input.
    """
    keys = list(keys)
    data = df.select(*_keys(keys), F.col(quote_ident(value)).cast("double").alias("__v"))
    delta = 4.0 / accuracy
    pcts: list[float] = []
    for p in probs:
        pcts += [max(0.0, p - delta), min(1.0, p + delta)]

    stats = cut_lineage(
        data.groupBy(*_keys(keys)).agg(
            F.count("__v").alias("n"),
            F.min("__v").alias("__min"),
            F.max("__v").alias("__max"),
            F.percentile_approx("__v", pcts, accuracy).alias("__sk"),
        )
    )

    # One state row per (group, quantile index) with a non-empty group.
    per_q = []
    for j, p in enumerate(probs):
        per_q.append(
            stats.where(F.col("n") > 0).select(
                *_keys(keys),
                F.lit(j).alias("__j"),
                F.ceil(F.lit(float(p)) * F.col("n")).cast("long").alias("__r"),
                F.col("__sk")[2 * j].alias("__lo"),
                F.col("__sk")[2 * j + 1].alias("__hi"),
                F.col("__min"),
                F.col("__max"),
            )
        )
    pending = per_q[0]
    for extra in per_q[1:]:
        pending = pending.unionByName(extra)
    # A rank of 0 (only when p = 0) reads as the minimum.
    pending = pending.withColumn("__r", F.greatest(F.col("__r"), F.lit(1)))

    # Brackets number at most one per group and quantile: few of them go to every task, so
    # the values are not shuffled on their group.
    few = stats.count() * len(probs) <= MAX_BROADCAST_BRACKETS
    finished: list[DataFrame] = []
    for _ in range(64):
        cand = cut_lineage(_bracket_candidates(data, F.broadcast(pending) if few else pending, keys))
        summary = cand.groupBy(*_keys(keys), "__j").agg(
            F.sum(F.when(F.col("__c").isNull(), F.col("__cnt")).otherwise(0)).alias("__below"),
            F.sum(F.when(F.col("__c").isNotNull(), F.col("__cnt")).otherwise(0)).alias("__inside"),
            F.count("__c").alias("__distinct"),
        )
        judged = _null_safe_join(pending, summary, keys + ["__j"], "left").select(
            *[F.col(quote_ident(c)) for c in pending.columns],
            F.coalesce("__below", F.lit(0)).alias("__below"),
            F.coalesce("__inside", F.lit(0)).alias("__inside"),
            F.coalesce("__distinct", F.lit(0)).alias("__distinct"),
        )
        valid = (F.col("__below") < F.col("__r")) & (F.col("__r") <= F.col("__below") + F.col("__inside"))
        judged = cut_lineage(
            judged.withColumn(
                "__status",
                F.when(~valid, F.lit("reset"))
                .when(F.col("__distinct") <= max_candidates, F.lit("done"))
                .otherwise(F.lit("narrow")),
            ),
            reuse_input=False,
        )
        done = judged.where(F.col("__status") == "done")
        finished.append(_pick_exact(cand, done, keys))
        open_brackets = judged.agg(F.sum(F.when(F.col("__status") != "done", 1).otherwise(0))).first()[0]
        if not open_brackets:
            break
        reset = judged.where(F.col("__status") == "reset").select(
            *_keys(keys), "__j", "__r",
            F.col("__min").alias("__lo"), F.col("__max").alias("__hi"), "__min", "__max",
        )
        narrow = judged.where(F.col("__status") == "narrow")
        narrowed = _narrow(data, narrow, keys, accuracy)
        pending = cut_lineage(reset.unionByName(narrowed))
    else:
        raise RuntimeError("exact quantile search did not converge")

    picked = finished[0]
    for extra in finished[1:]:
        picked = picked.unionByName(extra)
    wide = picked.groupBy(*_keys(keys)).agg(
        *[F.max(F.when(F.col("__j") == j, F.col("__q"))).alias(f"q{j}") for j in range(len(probs))]
    )
    out = _null_safe_join(stats.select(*_keys(keys), "n"), wide, keys, "left")
    # Everything above reads checkpoints, so the result is cheap to recompute.
    return out.select(*_keys(keys), "n", *[F.col(f"q{j}") for j in range(len(probs))])


def _bracket_candidates(data: DataFrame, pending: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, j, candidate value or NULL for 'below', count) for the pending brackets.

    Rows above a bracket are dropped. The aggregation runs map-side first, so all rows
    below a bracket become one counter per task before anything is shuffled.
    """
    joined = _null_safe_join(
        data.where(F.col("__v").isNotNull()),
        pending.select(*_keys(keys), "__j", "__lo", "__hi"),
        keys,
    )
    return (
        joined.where(F.col("__v") <= F.col("__hi"))
        .select(
            *_keys(keys),
            "__j",
            F.when(F.col("__v") >= F.col("__lo"), F.col("__v")).alias("__c"),
        )
        .groupBy(*_keys(keys), "__j", "__c")
        .agg(F.count(F.lit(1)).alias("__cnt"))
    )


def _pick_exact(cand: DataFrame, done: DataFrame, keys: list[str]) -> DataFrame:
    """The smallest candidate whose running count (after the rows below) reaches the rank."""
    inside = _null_safe_join(
        cand.where(F.col("__c").isNotNull()),
        done.select(*_keys(keys), "__j", "__r", "__below"),
        keys + ["__j"],
    )
    w = Window.partitionBy(*_keys(keys), "__j").orderBy("__c").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("__run", F.col("__below") + F.sum("__cnt").over(w))
    return ranked.where(F.col("__run") >= F.col("__r")).groupBy(*_keys(keys), "__j").agg(
        F.min("__c").alias("__q")
    )


def _narrow(data: DataFrame, narrow: DataFrame, keys: list[str], accuracy: int) -> DataFrame:
    """New, tighter brackets from a grid of percentiles over the rows inside the old ones."""
    grid = [i / _GRID for i in range(_GRID + 1)]
    inside = _null_safe_join(
        data.where(F.col("__v").isNotNull()),
        narrow.select(*_keys(keys), "__j", "__lo", "__hi"),
        keys,
    ).where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
    sketch = inside.groupBy(*_keys(keys), "__j").agg(
        F.percentile_approx("__v", grid, accuracy * 10).alias("__g")
    )
    joined = _null_safe_join(narrow, sketch, keys + ["__j"])
    slack = 4.0 / (accuracy * 10)
    frac = (F.col("__r") - F.col("__below")) / F.col("__inside")
    lo_idx = F.greatest(F.lit(0), F.floor((frac - F.lit(slack)) * _GRID).cast("int"))
    hi_idx = F.least(F.lit(_GRID), F.ceil((frac + F.lit(slack)) * _GRID).cast("int") + 1)
    return joined.select(
        *_keys(keys), "__j", "__r",
        F.element_at("__g", lo_idx + 1).alias("__lo"),
        F.element_at("__g", hi_idx + 1).alias("__hi"),
        "__min", "__max",
    )
