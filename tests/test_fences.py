"""Exact quartiles, fences and outlier tests."""

from __future__ import annotations

import math
import random

from tablescrub.operators.fences import approx_iqr_fences, flag_outliers, iqr_fences, iqr_outliers
from tablescrub.operators.quantiles import discrete_quantiles


def _f4(spark):
    rows = [(1, 1.0, -50.0), (2, 2.0, 2.0), (3, 3.0, 3.0), (4, 4.0, 4.0), (5, 5.0, 5.0), (6, 6.0, 6.0),
            (7, 7.0, 12.0), (8, 100.0, 100.0)]
    return spark.createDataFrame(rows, "id bigint, a double, b double")


def test_fences_of_small_table(spark):
    f = {r["column_name"]: r for r in iqr_fences(_f4(spark), ["a", "b"]).collect()}
    for c in ("a", "b"):
        assert (f[c]["q1"], f[c]["q3"], f[c]["lower"], f[c]["upper"]) == (2.0, 6.0, -4.0, 12.0)


def test_any_and_all(spark):
    df = _f4(spark)
    anyo = {r["id"] for r in iqr_outliers(df, ["a", "b"], how="any").collect()}
    allo = {r["id"] for r in iqr_outliers(df, ["a", "b"], how="all").collect()}
    assert anyo == {1, 8} and allo == {8}


def test_nan_and_null_rules(spark):
    rows = [(i, float(i)) for i in range(1, 9)] + [(9, float("nan")), (10, None)]
    df = spark.createDataFrame(rows, "id bigint, x double")
    f = iqr_fences(df, ["x"]).first()
    assert f["n"] == 8 and (f["q1"], f["q3"]) == (2.0, 6.0)
    flagged = {r["id"] for r in iqr_outliers(df, ["x"]).collect()}
    assert flagged == {9}


def test_empty_column_has_null_fences(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id bigint, x double")
    f = iqr_fences(df, ["x"]).first()
    assert f["n"] == 0 and f["q1"] is None and f["upper"] is None


def _brute(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    return vals[max(1, math.ceil(p * len(vals))) - 1]


def test_quantiles_match_sorting_with_narrowing(spark):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        n = [1, 2, 7, 500, 3000][g]
        for _ in range(n):
            rows.append((f"g{g}", float(rng.choice([rng.gauss(0, 1), round(rng.random(), 1)]))))
    df = spark.createDataFrame(rows, "g string, v double")
    # A tiny candidate budget forces the narrowing rounds.
    for budget in (1_000_000, 3):
        got = {r["g"]: (r["q0"], r["q1"]) for r in discrete_quantiles(df, ["g"], "v", [0.25, 0.75], 100, budget).collect()}
        for g in got:
            vals = [v for gg, v in rows if gg == g]
            assert got[g] == (_brute(vals, 0.25), _brute(vals, 0.75)), (g, budget)


def test_grouped_fences_null_group(spark):
    rows = [(None, 1.0), (None, 2.0), (None, 3.0), ("a", 10.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    f = {r["g"]: r for r in iqr_fences(df, ["x"], by=["g"]).collect()}
    assert f[None]["q1"] == 1.0 and f[None]["q3"] == 3.0 and f["a"]["q1"] == 10.0
    flagged = flag_outliers(df, ["x"], iqr_fences(df, ["x"], by=["g"]), by=["g"])
    assert flagged.count() == 4


def test_approx_fences_within_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.random() for _ in range(20000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id bigint, x double")
    f = approx_iqr_fences(df, ["x"]).first()
    srt = sorted(vals)
    n = len(vals)
    for q, p in ((f["q1"], 0.25), (f["q3"], 0.75)):
        r = math.ceil(p * n)
        below = sum(1 for v in srt if v < q)
        at_or_below = sum(1 for v in srt if v <= q)
        assert below <= r + 0.001 * n and at_or_below >= r - 0.001 * n


def test_rows_without_outliers_are_kept_without_naming_columns(spark):
    rows = spark.range(4).selectExpr("id", "nullif(id, 3) * 1.0D as x", "id * 2.0D as y")
    fences = spark.createDataFrame([("x", 0.0, 1.0), ("y", 1.0, 9.0)], "column_name string, lower double, upper double")
    flagged = flag_outliers(rows, ["x", "y"], fences)
    assert {r["id"]: (r["outlying_columns"], r["n_outlying"]) for r in flagged.collect()} == {0: (["y"], 1), 1: ([], 0), 2: (["x"], 1), 3: ([], 0)}
    kept = flagged.where("n_outlying = 0").select("id")
    assert "array(" not in kept._jdf.queryExecution().optimizedPlan().toString()
