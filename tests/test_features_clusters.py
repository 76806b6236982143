"""Scaling, sampling, K-means assignment, costs and silhouettes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablescrub.operators import clusters as K
from tablescrub.operators.features import keyed_sample, min_max_scale, scaled_features
from tablescrub.operators.fences import flag_outliers, iqr_fences


def test_min_max_scale_rounds_half_even(spark):
    df = spark.createDataFrame([(1, 0.0, 7.0), (2, 1.0, 7.0), (3, 32.0, 7.0), (4, 64.0, 7.0), (5, None, float("nan"))],
                               "id bigint, x double, c double")
    got = {r["id"]: (r["x_scaled"], r["c_scaled"]) for r in min_max_scale(df, ["x", "c"], keep=["id"]).collect()}
    assert got[1] == (0.0, 0.5) and got[2] == (0.01562, 0.5) and got[3] == (0.5, 0.5) and got[4] == (1.0, 0.5)
    assert got[5] == (None, None)


def test_scaled_features_drop_incomplete_rows(spark):
    df = spark.createDataFrame([(1, 0.0, 1.0), (2, 10.0, None), (3, 5.0, 3.0)], "id bigint, x double, y double")
    feats, ranges = scaled_features(df, ["x", "y"], "id")
    got = {r["id"]: r["features"] for r in feats.collect()}
    assert got == {1: [0.0, 0.0], 3: [1.0, 1.0]} and ranges["x"] == (0.0, 5.0)


def test_keyed_sample_ignores_layout(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = {r["k"] for r in keyed_sample(ids, "k", 0.01, 42).collect()}
    b = {r["k"] for r in keyed_sample(ids.repartition(13).union(spark.range(50000, 51000).withColumnRenamed("id", "k")), "k", 0.01, 42).collect()}
    c = {r["k"] for r in keyed_sample(ids, "k", 0.01, 43).collect()}
    assert a == {k for k in b if k < 20000}
    assert abs(len(a) - 200) <= 4 * math.sqrt(20000 * 0.01 * 0.99)
    assert a != c


def _points(spark, values):
    return spark.createDataFrame([(i, [float(v)]) for i, v in enumerate(values)], "id bigint, features array<double>")


def test_far_points_clusters_and_outliers(spark):
    offsets = [-20, -2, -2, -1, -1, 1, 1, 2, 2, 20]
    df = _points(spark, [o for o in offsets] + [1000 + o for o in offsets])
    centres = K.fit_kmeans(df, 2, seed=1)
    assert [round(c[0], 6) for c in centres] == [0.0, 1000.0]
    assigned = K.assign(df, centres, distance_type="float")
    assert K.clustering_cost(df, centres) == 1640.0
    fences = iqr_fences(assigned, ["distances"], by=["prediction"])
    f = {r["prediction"]: (r["q1"], r["q3"], r["lower"], r["upper"]) for r in fences.collect()}
    assert f[0] == (1.0, 2.0, -0.5, 3.5) and f[1] == (1.0, 2.0, -0.5, 3.5)
    out = flag_outliers(assigned, ["distances"], fences, by=["prediction"]).where(F.col("n_outlying") > 0)
    values = sorted(r["features"][0] for r in out.collect())
    assert values == [-20.0, 20.0, 980.0, 1020.0]


def test_near_point_flagged_only_on_both_sides(spark):
    df = _points(spark, [-10] * 4 + [10] * 4 + [0])
    assigned = K.assign(df, [[0.0]], distance_type="float")
    fences = iqr_fences(assigned, ["distances"], by=["prediction"])
    both = flag_outliers(assigned, ["distances"], fences, by=["prediction"]).where(F.col("n_outlying") > 0)
    upper = flag_outliers(assigned, ["distances"], fences, by=["prediction"], side="upper").where(F.col("n_outlying") > 0)
    assert [r["features"][0] for r in both.collect()] == [0.0]
    assert upper.count() == 0


def test_too_few_points_gives_fewer_centres(spark):
    centres = K.fit_kmeans(_points(spark, [1, 1, 2, 2]), 4, seed=1)
    assert sorted(c[0] for c in centres) == [1.0, 2.0]


def test_centres_do_not_depend_on_how_rows_are_stored(spark):
    spread = lambda i, m: (i * 7919 % m) / m  # no clear clusters, so that the start decides the result
    points = [(i, [spread(i, 101), spread(i, 211), spread(i, 307)]) for i in range(3000)]
    df = spark.createDataFrame(points, "id bigint, features array<double>")
    stored = [df.coalesce(1), df.repartition(13), df.orderBy(F.desc("features")), df.union(df.limit(0)).repartition(5, "id")]

    def rounded(centres):
        return [[round(x, 9) for x in c] for c in centres]

    fits = [rounded(K.fit_kmeans(d, 6, seed=3)) for d in stored]
    assert all(f == fits[0] for f in fits) and len(fits[0]) == 6
    assert rounded(K.fit_kmeans(df, 6, seed=4)) != fits[0]
    sweeps = [[tuple(round(v, 9) for v in r) for r in K.sweep_k(d, "id", rate=0.3, repeats=2, max_k=5, rows_per_partition=200).collect()] for d in stored[:2]]
    assert sweeps[0] == sweeps[1]


def test_cost_and_silhouette(spark):
    df = _points(spark, [0, 1, 10, 11])
    centres = [[0.5], [10.5]]
    assigned = K.assign(df, centres)
    assert K.clustering_cost(df, centres) == 1.0
    s = K.silhouette(assigned, 1).first()
    assert abs(s["silhouette"] - 0.98995025) < 1e-7 and s["groups"] == 2


def test_silhouette_matches_pairwise_definition(spark):
    pts = [(0, [0.0, 0.0]), (1, [1.0, 0.5]), (2, [0.2, 0.9]), (3, [5.0, 5.0]), (4, [6.0, 5.5]), (5, [9.0, 0.0])]
    labels = [0, 0, 0, 1, 1, 2]
    df = spark.createDataFrame([(i, f, g) for (i, f), g in zip(pts, labels)], "id bigint, features array<double>, prediction int")

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    scores = []
    for (i, f), g in zip(pts, labels):
        own = [p for (j, p), h in zip(pts, labels) if h == g and j != i]
        if not own:
            scores.append(0.0)
            continue
        a = sum(d2(f, p) for p in own) / len(own)
        b = min(sum(d2(f, p) for (j, p), h in zip(pts, labels) if h == o) / labels.count(o) for o in set(labels) - {g})
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = K.silhouette(df, 2).first()["silhouette"]
    assert abs(got - sum(scores) / len(scores)) < 1e-9


def test_lloyd_from_fixed_start(spark):
    df = _points(spark, [0, 1, 2, 10, 11, 12])
    final, rounds = K.lloyd(df, [[0.0], [1.0]], 1)
    assert [round(c[0], 9) for c in final] == [1.0, 11.0] and rounds >= 2


def test_sweep_shape(spark):
    feats = spark.createDataFrame([(i, [float(i % 7), float(i % 3)]) for i in range(200)], "id bigint, features array<double>")
    sweep = K.sweep_k(feats, "id", rate=0.2, repeats=2, max_k=4)
    rows = sweep.collect()
    assert len(rows) == 2 * 3
    for r in rows:
        assert r["elbow_cost"] is None or r["elbow_cost"] >= 0
        assert r["silhouette"] is None or -1 <= r["silhouette"] <= 1


def test_fewer_distinct_points_than_clusters(spark):
    feats = spark.createDataFrame([(i, [float(i % 2), 0.0]) for i in range(40)], "id bigint, features array<double>")
    assert K.fit_kmeans(feats, 4) == [[0.0, 0.0], [1.0, 0.0]]
    sweep = K.sweep_k(feats, "id", rate=1.0, repeats=1, max_k=4).collect()
    assert [(r["k"], r["elbow_cost"], r["silhouette"]) for r in sweep] == [(2, 0.0, 1.0), (3, 0.0, 1.0), (4, 0.0, 1.0)]


def test_batched_evaluation_matches_single_model_scores(spark):
    pts = [[0.0, 0.0], [0.1, 0.2], [0.9, 1.0], [1.0, 0.8], [0.5, 0.5], [0.2, 0.9], [0.3, 0.1]]
    drawn = spark.createDataFrame([(s, p) for s in (0, 1) for p in pts[: 5 + s]], "seed int, features array<double>")
    fitted = {(0, 2): [[0.05, 0.1], [0.8, 0.8]], (1, 3): [[0.1, 0.1], [0.5, 0.5], [0.95, 0.9]]}
    got = K.evaluate_fits(drawn, fitted, 2)
    for (seed, k), centres in fitted.items():
        smp = drawn.where(F.col("seed") == seed).select("features")
        cost = K.clustering_cost(smp, centres)
        sil = K.silhouette(K.assign(smp, centres), 2).first()["silhouette"]
        assert abs(got[(seed, k)][0] - cost) < 1e-9
        assert abs(got[(seed, k)][1] - sil) < 1e-9


def _watched(spark, points):
    """A table of the points, and a counter of how often one of them is computed."""
    computed = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    return spark.createDataFrame(points, "id long, features array<double>").mapInPandas(run, "id long, features array<double>"), computed


def test_lloyd_rounds_read_stored_coordinates(spark):
    df, computed = _watched(spark, [(i, [float(i)]) for i in range(40)])
    _, rounds = K.lloyd(df, [[0.0], [1.0]], 1)
    assert rounds > 3
    assert computed.value == 40


def test_fits_from_many_seeds_share_one_table(spark):
    df, computed = _watched(spark, [(i, [float(i % 7), float(i * i % 11)]) for i in range(60)])
    runs = K.fit_kmeans_seeds(df, 3, range(5))
    assert computed.value < 5 * 60
    assert runs == [K.fit_kmeans(df, 3, seed=seed) for seed in range(5)]
