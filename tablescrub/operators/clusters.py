"""K-means clustering, distances to centres, costs and silhouettes.

Fitting uses MLlib's distributed K-means. Everything else (assignment, distances, costs,
silhouettes, fixed-start Lloyd rounds) is written with native column expressions over
``array<double>`` features, with the K centres inlined as literals: K is a small,
caller-chosen number, so the centres are bounded and never grow with the data.

Centres are numbered from 0 in ascending lexicographic order of their coordinates, and
a row's prediction is its nearest centre with ties going to the lower number, so the
numbering and assignment follow from the centres alone, whatever MLlib's internal order.

MLlib draws its starting centres by the place of each row in its partition. Fits therefore
deal the rows out by hash and sort them first, so that one seed gives the same centres, up to
the rounding of sums, however the rows are stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tablescrub.functions.text import quote_ident
from tablescrub.functions.vectors import dot, squared_distance
from tablescrub.operators.features import keyed_fraction

Centres = list[list[float]]

CENTRES_SCHEMA = StructType(
    [
        StructField("prediction", IntegerType(), False),
        StructField("center", ArrayType(DoubleType(), False), False),
        StructField("center_list", StringType(), False),
    ]
)


#: Rows that one task of a K-means fit holds.
ROWS_PER_PARTITION = 1_000_000


def order_centres(centres: Sequence[Sequence[float]]) -> Centres:
    """Centres sorted in ascending lexicographic order of their coordinates."""
    return sorted([list(map(float, c)) for c in centres])


def _in_fixed_places(rows: DataFrame, n: int, features_col: str, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """The vectors of ``n`` rows as ``__vec``, in partitions and an order that follow from the rows alone.

    The hash takes in every column, so that records with equal vectors spread over the partitions.
    """
    from pyspark.ml.functions import array_to_vector

    parts = max(1, -(-n // rows_per_partition))
    f = F.col(quote_ident(features_col))
    dealt = rows.repartition(parts, *[F.col(quote_ident(c)) for c in rows.columns])
    return dealt.select(f.alias("__f")).sortWithinPartitions("__f").select(array_to_vector("__f").alias("__vec"))


def fit_kmeans(
    features: DataFrame,
    k: int,
    seed: int = 1,
    features_col: str = "features",
    max_iter: int = 20,
    tol: float = 1e-4,
) -> Centres:
    """Fit MLlib K-means (k-means|| start, Euclidean) and return the ordered centres.

    Fewer than k centres come back when the data has fewer distinct points. The same rows and
    seed give the same centres in any partitioning.
    """
    from pyspark.ml.clustering import KMeans

    vec = _in_fixed_places(features, features.count(), features_col)
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__vec", solver="row").fit(vec)
    return order_centres([c.tolist() for c in model.clusterCenters()])


def fit_kmeans_seeds(features: DataFrame, k: int, seeds: Sequence[int], features_col: str = "features", max_iter: int = 20, tol: float = 1e-4) -> list[Centres]:
    """What ``fit_kmeans`` returns for each seed; all fits read one stored copy of the vectors."""
    from pyspark.ml.clustering import KMeans

    n = features.count()
    vec = _in_fixed_places(features, n, features_col).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(seed: int) -> Centres:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__vec", solver="row").fit(vec)
        return order_centres([c.tolist() for c in model.clusterCenters()])

    # Each fit holds a number per row in memory, so there are only as many at once as keep the cores busy.
    at_once = -(-features.sparkSession.sparkContext.defaultParallelism // max(1, -(-n // ROWS_PER_PARTITION)))
    with ThreadPoolExecutor(max(1, min(len(seeds), at_once))) as pool:
        runs = list(pool.map(fit, seeds))
    vec.unpersist()
    return runs


def _sq_dist(features: Column, centre: Sequence[float]) -> Column:
    total = None
    for i, c in enumerate(centre):
        d = features[i] - F.lit(float(c))
        term = d * d
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def nearest_centre(features: Column, centres: Centres) -> Column:
    """struct(sq, prediction): squared distance to, and number of, the nearest centre.

    Ties go to the lower number (structs compare field by field).
    """
    if not centres:
        return F.lit(None).cast("struct<sq:double,prediction:int>")
    options = [
        F.struct(_sq_dist(features, c).alias("sq"), F.lit(j).cast("int").alias("prediction"))
        for j, c in enumerate(centres)
    ]
    return F.array_min(F.array(*options)) if len(options) > 1 else options[0]


def assign(
    df: DataFrame,
    centres: Centres,
    features_col: str = "features",
    distance_type: str = "double",
) -> DataFrame:
    """Add ``prediction`` (nearest centre) and ``distances`` (Euclidean, as the given type)."""
    near = nearest_centre(F.col(quote_ident(features_col)), centres)
    return (
        df.withColumn("__near", near)
        .withColumn("prediction", F.col("__near.prediction"))
        .withColumn("distances", F.sqrt(F.col("__near.sq")).cast(distance_type))
        .drop("__near")
    )


def distance_to(df: DataFrame, centres: Centres, group_col: str, features_col: str = "features") -> Column:
    """Euclidean distance from each row's features to the centre numbered by ``group_col``."""
    expr = None
    for j, c in enumerate(centres):
        if c is None:
            continue
        d = F.sqrt(_sq_dist(F.col(quote_ident(features_col)), c))
        expr = F.when(F.col(quote_ident(group_col)) == j, d) if expr is None else expr.when(F.col(quote_ident(group_col)) == j, d)
    return expr if expr is not None else F.lit(None).cast("double")


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """(prediction, center, center_list): one row per centre, coordinates comma-joined
    with the shortest decimal that reads back as the same double."""
    rows = [(j, [float(x) for x in c], ",".join(repr(float(x)) for x in c)) for j, c in enumerate(centres)]
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


def group_means(
    df: DataFrame,
    group_col: str,
    n_groups: int,
    dims: int,
    features_col: str = "features",
) -> list[list[float] | None]:
    """Mean vector of each group 0..n_groups-1 (None for an empty group).

    One partial aggregation; only n_groups rows reach the driver.
    """
    f = F.col(quote_ident(features_col))
    rows = (
        df.where(F.col(quote_ident(group_col)).isNotNull())
        .groupBy(F.col(quote_ident(group_col)).alias("g"))
        .agg(*[F.avg(f[i]).alias(f"m{i}") for i in range(dims)])
        .collect()
    )
    out: list[list[float] | None] = [None] * n_groups
    for r in rows:
        if 0 <= r["g"] < n_groups:
            out[r["g"]] = [float(r[f"m{i}"]) for i in range(dims)]
    return out


def group_costs(df: DataFrame, group_col: str = "prediction", distance_col: str = "distances") -> DataFrame:
    """(prediction, records, cost): per group, rows and summed squared distance."""
    d = F.col(quote_ident(distance_col)).cast("double")
    return df.groupBy(F.col(quote_ident(group_col)).alias("prediction")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(d * d).alias("cost")
    )


def clustering_cost(df: DataFrame, centres: Centres, features_col: str = "features") -> float | None:
    """Sum over rows of the squared distance to the nearest centre (the elbow cost)."""
    near = nearest_centre(F.col(quote_ident(features_col)), centres)
    row = df.agg(F.sum(near["sq"]).alias("cost"), F.count(F.lit(1)).alias("n")).first()
    return None if row["n"] == 0 else float(row["cost"])


def silhouette(
    df: DataFrame,
    dims: int,
    features_col: str = "features",
    prediction_col: str = "prediction",
    cost_col: str | None = None,
) -> DataFrame:
    """One row (silhouette, records, groups) with squared Euclidean distance.

    For a row x in cluster A: a = mean squared distance to the other members of A,
    b = the smallest mean squared distance to the members of another cluster, and
    s = (b - a) / max(a, b) (0 when x is alone in A or max(a, b) = 0). The mean squared
    distance from x to a cluster C is |x|^2 - 2 x.mean(C) + mean(|y|^2 over C), so one
    aggregation of per-cluster sums suffices instead of comparing all pairs. The
    silhouette is NULL with fewer than two non-empty clusters. With ``cost_col`` (each
    row's squared distance to its centre) the sum is returned as ``cost`` from the same
    pass.
    """
    f = F.col(quote_ident(features_col))
    p = F.col(quote_ident(prediction_col))
    norm2 = None
    for i in range(dims):
        norm2 = f[i] * f[i] if norm2 is None else norm2 + f[i] * f[i]
    sq = F.col(quote_ident(cost_col)) if cost_col else F.lit(0.0)
    base = df.select(p.alias("__p"), f.alias("__f"), norm2.alias("__n2"), sq.alias("__sq")).where(
        F.col("__p").isNotNull()
    )
    stats = base.groupBy("__p").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("__n2").alias("n2sum"),
        F.sum("__sq").alias("sqsum"),
        *[F.sum(F.col("__f")[i]).alias(f"s{i}") for i in range(dims)],
    ).collect()
    groups = len(stats)
    cost = float(sum(r["sqsum"] for r in stats)) if stats else None
    if groups < 2:
        records = sum(int(r["cnt"]) for r in stats)
        out = df.sparkSession.createDataFrame(
            [(None, records, groups)], "silhouette double, records bigint, groups bigint"
        )
        return out.withColumn("cost", F.lit(cost).cast("double")) if cost_col else out
    terms = []
    for r in stats:
        cnt = int(r["cnt"])
        dot = None
        for i in range(dims):
            t = F.col("__f")[i] * F.lit(float(r[f"s{i}"]))
            dot = t if dot is None else dot + t
        mean_sq = F.col("__n2") - F.lit(2.0) * dot / F.lit(float(cnt)) + F.lit(float(r["n2sum"]) / cnt)
        terms.append((r["__p"], cnt, mean_sq))
    own_size = None
    a_expr = None
    for g, cnt, mean_sq in terms:
        cond = F.col("__p") == F.lit(g)
        within = F.lit(0.0) if cnt == 1 else mean_sq * F.lit(cnt / (cnt - 1.0))
        a_expr = F.when(cond, within) if a_expr is None else a_expr.when(cond, within)
        own_size = F.when(cond, F.lit(cnt)) if own_size is None else own_size.when(cond, F.lit(cnt))
    others = [F.when(F.col("__p") != F.lit(g), mean_sq) for g, _, mean_sq in terms]
    b_expr = F.least(*others)
    scored = base.select(own_size.alias("size"), a_expr.alias("a"), b_expr.alias("b"))
    s = (
        F.when(F.col("size") <= 1, F.lit(0.0))
        .when(F.greatest("a", "b") <= 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    )
    result = scored.agg(
        F.avg(s).alias("silhouette"),
        F.count(F.lit(1)).alias("records"),
        F.lit(groups).cast("long").alias("groups"),
    )
    return result.withColumn("cost", F.lit(cost).cast("double")) if cost_col else result


def _nearest_of(distances: Sequence[str], ids: Sequence[int]) -> Column:
    """Number of the column with the smallest distance; ties go to the lower number."""
    least = F.least(*distances) if len(distances) > 1 else F.col(distances[0])
    return F.coalesce(*[F.when(F.col(d) == least, F.lit(j)) for d, j in zip(distances, ids)])


def lloyd(
    df: DataFrame,
    start: list[list[float] | None],
    dims: int,
    features_col: str = "features",
    max_rounds: int = 100,
) -> tuple[list[list[float] | None], int]:
    """Lloyd iterations from fixed starting centres, keeping their numbers.

    Each round assigns every row to its nearest centre (ties to the lower number) and
    moves each centre to the mean of its rows; a centre with no rows stays. Stops when
    no assignment changes or after ``max_rounds``. A round is one aggregation whose
    result is k rows; the change count rides along in the same pass. The coordinates are
    stored once, a column each, and the centres travel as a one-row broadcast table of
    numbers, so every round runs the same compiled code. Returns the final centres (the means of the final assignment) and
    the number of rounds run.
    """
    spark = df.sparkSession
    f = F.col(quote_ident(features_col))
    ids = [j for j, c in enumerate(start) if c is not None]
    points = df.select(*[f[i].alias(f"x{i}") for i in range(dims)]).persist(StorageLevel.MEMORY_AND_DISK)
    names = [[f"{side}{j}_{i}" for i in range(dims)] for side in ("now", "old") for j in ids]
    schema = ", ".join(f"{c} double" for centre in names for c in centre)
    distances = [reduce(Column.__add__, [(F.col(f"x{i}") - F.col(c)) * (F.col(f"x{i}") - F.col(c)) for i, c in enumerate(centre)]) for centre in names]
    measured = [f"d{n}" for n in range(len(names))]
    now, before = _nearest_of(measured[: len(ids)], ids), _nearest_of(measured[len(ids) :], ids)

    current = list(start)
    previous = None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        values = [float(x) for centres in (current, previous or current) for j in ids for x in centres[j]]
        table = F.broadcast(spark.createDataFrame([tuple(values)], schema))
        rows = (
            points.crossJoin(table)
            .select(*[f"x{i}" for i in range(dims)], *[d.alias(m) for d, m in zip(distances, measured)])
            .select(*[f"x{i}" for i in range(dims)], now.alias("j"), before.alias("was"))
            .groupBy("j")
            .agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(dims)], F.count_if(F.col("j") != F.col("was")).alias("ch"))
            .collect()
        )
        moved = list(current)
        n_changed = 0
        for r in rows:
            moved[r["j"]] = [float(r[f"m{i}"]) for i in range(dims)]
            n_changed += int(r["ch"])
        settled = previous is not None and n_changed == 0
        previous, current = current, moved
        if settled:
            break
    points.unpersist()
    return current, rounds


def evaluate_fits(
    drawn: DataFrame, fitted: dict[tuple[int, int], Centres], dims: int
) -> dict[tuple[int, int], tuple[float, float | None, int]]:
    """Elbow cost and silhouette of many fitted models on their samples, in two jobs.

    ``drawn`` holds (seed, features) sample rows; ``fitted`` maps (seed, k) to centres.
    The centre sets (a bounded number of small vectors) are broadcast; every sample row
    is scored against each model of its seed with higher-order functions. One
    aggregation gives per-cluster sums, and a second gives each model's cost and mean
    silhouette (squared Euclidean, from the per-cluster sums as in ``silhouette``).
    Returns (seed, k) -> (cost, silhouette, non-empty clusters).
    """
    if not fitted:
        return {}
    spark = drawn.sparkSession
    models = spark.createDataFrame(
        [(s, k, c) for (s, k), c in fitted.items()], "seed int, k int, centres array<array<double>>"
    )

    scored = drawn.join(F.broadcast(models), "seed").select(
        "seed",
        "k",
        "features",
        F.array_min(
            F.transform("centres", lambda c, j: F.struct(squared_distance(F.col("features"), c).alias("sq"), j.alias("p")))
        ).alias("near"),
        dot(F.col("features"), F.col("features")).alias("n2"),
    ).select("seed", "k", "features", "n2", F.col("near.sq").alias("sq"), F.col("near.p").alias("p")).persist()
    stats = scored.groupBy("seed", "k", "p").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("n2").alias("n2sum"),
        F.sum("sq").alias("sqsum"),
        *[F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(dims)],
    ).collect()
    per_model: dict[tuple[int, int], list] = {}
    for r in stats:
        per_model.setdefault((r["seed"], r["k"]), []).append(r)
    rows = []
    for (s, k), rs in per_model.items():
        rs = sorted(rs, key=lambda r: r["p"])
        rows.append((
            s, k,
            [int(r["p"]) for r in rs],
            [int(r["cnt"]) for r in rs],
            [float(r["n2sum"]) for r in rs],
            [[float(r[f"s{i}"]) for i in range(dims)] for r in rs],
        ))
    clusters = spark.createDataFrame(
        rows, "seed int, k int, ids array<int>, cnts array<bigint>, n2s array<double>, sums array<array<double>>"
    )
    mean_sq = F.transform(
        F.arrays_zip("cnts", "n2s", "sums"),
        lambda z: F.col("n2") - F.lit(2.0) * dot(F.col("features"), z["sums"]) / z["cnts"] + z["n2s"] / z["cnts"],
    )
    own = F.array_position(F.col("ids"), F.col("p").cast("int"))
    with_stats = scored.join(F.broadcast(clusters), ["seed", "k"]).select(
        "seed", "k", "sq", mean_sq.alias("msq"), own.alias("own"), "cnts"
    )
    size = F.element_at("cnts", F.col("own").cast("int"))
    a = F.when(size <= 1, F.lit(0.0)).otherwise(F.element_at("msq", F.col("own").cast("int")) * size / (size - 1))
    b = F.array_min(F.filter(F.transform("msq", lambda m, i: F.when(i + 1 != F.col("own"), m)), lambda m: m.isNotNull()))
    sil = (
        F.when(size <= 1, F.lit(0.0))
        .when(F.greatest(a, b) <= 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    summary = with_stats.groupBy("seed", "k").agg(
        F.sum("sq").alias("cost"), F.avg(sil).alias("silhouette"), F.max(F.size("cnts")).alias("groups")
    ).collect()
    scored.unpersist()
    return {(r["seed"], r["k"]): (float(r["cost"]), r["silhouette"], int(r["groups"])) for r in summary}


def sweep_k(
    features: DataFrame,
    id_col: str,
    rate: float = 0.0005,
    repeats: int = 5,
    max_k: int = 10,
    features_col: str = "features",
    parallelism: int = 16,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """(seed, k, elbow_cost, silhouette) for seeds 0..repeats-1 and K = 2..max_k.

    Seed s draws a keyed sample (each row kept with probability ``rate`` by a hash of its
    id and s) and seeds the K-means fit. Both scores are measured on the sample; they
    are NULL when the sample is empty or yields fewer than two clusters. Each sample is
    cached once and shared by its fits; independent fits run as concurrent Spark jobs.
    """
    from pyspark.ml.clustering import KMeans

    spark = features.sparkSession
    f = F.col(quote_ident(features_col))
    # One pass draws every seed's sample: each row lists the seeds that keep it.
    keep = F.filter(
        F.array(*[F.when(keyed_fraction(F.col(quote_ident(id_col)), s) < F.lit(float(rate)), F.lit(s)) for s in range(repeats)]),
        lambda x: x.isNotNull(),
    )
    drawn = features.select(F.explode(keep).alias("seed"), F.col(quote_ident(id_col)).alias("id"), f.alias("features")).persist()
    sizes = {s: 0 for s in range(repeats)}
    spread = drawn.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), (F.min("features") != F.max("features")).alias("differ"))
    # Equal points form one cluster, which has no scores, and MLlib cannot fit them.
    sizes.update({r["seed"]: int(r["n"]) for r in spread.collect() if r["differ"]})
    dims_row = drawn.select(F.size("features").alias("d")).first()
    dims = int(dims_row["d"]) if dims_row else 0
    samples = {}
    for seed in range(repeats):
        # Small samples run as one partition: K-means launches a job per iteration, and
        # on a few thousand rows the cost is in tasks, not rows.
        sample = drawn.where(F.col("seed") == seed).select("id", "features")
        samples[seed] = _in_fixed_places(sample, sizes[seed], "features", rows_per_partition).persist()

    def fit(task):
        seed, k = task
        if sizes[seed] == 0:
            return task, []
        model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, featuresCol="__vec", solver="row").fit(samples[seed])
        return task, order_centres([c.tolist() for c in model.clusterCenters()])

    tasks = [(seed, k) for seed in range(repeats) for k in range(2, max_k + 1)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = dict(pool.map(fit, tasks))
    for smp in samples.values():
        smp.unpersist()
    scores = evaluate_fits(drawn, {t: c for t, c in fitted.items() if len(c) >= 2}, dims)
    drawn.unpersist()
    results = []
    for seed, k in tasks:
        cost, sil, groups = scores.get((seed, k), (None, None, 0))
        results.append((seed, k, cost, sil) if groups >= 2 else (seed, k, None, None))
    return spark.createDataFrame(results, "seed bigint, k bigint, elbow_cost double, silhouette double")
