"""What each published file changed: the fences and the corrections, kept current file by file.

Both jobs keep their state in versioned tables. An update reads the files published since the
last one and adds the rows of their publication times; rows of earlier times are never touched.
The table of results is written last, so an update that dies is simply done again. Publication
times must rise: a file stamped no later than the last one taken in is not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.operators import labels as L
from tablescrub.operators.fences import to_long
from tablescrub.operators.similarity import similar_between
from tablescrub.plans.deliveries import publish_version, table_versions
from tablescrub.plans.payroll import LABEL, MAX_DISTANCE, MEASURES, payroll
from tablescrub.session import cut_lineage, scratch_path
from tablescrub.sources.tables import distinct_records, write_report

#: Values are first looked at in two bins per factor of e in size; each closer look divides a bin
#: in 32. Both are powers of two, so that bins nest. A bin of at most ``FEW`` rows is not divided.
FIRST_LOOK, CLOSER, FEW = 1, 5, 64

#: Beyond this fineness a bin holds a few neighbouring numbers at most.
FINEST = 45


def _state(spark: SparkSession, root: str, results: str) -> tuple[DataFrame | None, list[str]]:
    """Results so far, and the names of the updates that completed them."""
    versions = table_versions(spark, f"{root}/{results}")
    return (spark.read.parquet(*versions) if versions else None), [v.rsplit("/", 1)[1] for v in versions]


def _new_steps(rows: DataFrame, history: DataFrame | None) -> tuple[DataFrame, list]:
    """Rows published since the last update with their ``step``, and the times in order.

    Steps number the new publication times from 1. There are as many times as files.
    """
    if history is not None:
        last = history.agg(F.max("published_at").cast("string").alias("t")).first()["t"]
        rows = rows.where(F.col("published_at") > F.lit(last).cast("timestamp_ntz"))
    times = [r["published_at"] for r in rows.select("published_at").distinct().orderBy("published_at").collect()]
    steps = rows.sparkSession.createDataFrame([(t, i) for i, t in enumerate(times, 1)], "published_at timestamp_ntz, step int")
    return rows.join(F.broadcast(steps), "published_at"), times


# ---------------------------------------------------------------- fences


def value_bin(value: Column, fineness: int) -> Column:
    """A whole number that never falls as the value rises, with 2 ** ``fineness`` steps per factor of e."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 2.0**fineness).cast("double")


_QUESTIONS = "step int, column_name string, name string, upto int, rank bigint, edge double, inclusive boolean"


def look_up(stored: DataFrame, asked: DataFrame) -> DataFrame:
    """Which value has a rank among those of the steps up to ``upto``, or how many lie below an edge.

    ``stored`` has step, column_name, value and count. All questions go down together through ever
    smaller bins. A look counts the parts of the bins in question per step and sums them up over the
    steps, so its work grows with the stored values and the questions, not with their product.
    Returns the questions with ``found``, the value at the rank, and ``below``, the number of values
    before it or below the edge (``inclusive``: or on it).
    """
    question = ["step", "column_name", "name", "upto", "rank", "edge", "inclusive"]
    asked = asked.withColumn("found", F.lit(0.0)).withColumn("below", F.lit(0).cast("long"))
    near, fineness, last = stored.withColumn("found", F.lit(0.0)), FIRST_LOOK, False
    while True:
        part_of = (lambda value: value) if last else (lambda value: value_bin(value, fineness))
        counts = near.groupBy("column_name", "found", part_of(F.col("value")).alias("part"), F.col("step").alias("upto")).agg(
            F.sum("count").alias("count"), F.count("*").alias("rows"), F.min("value").alias("least"), F.max("value").alias("most")
        )
        counts = cut_lineage(counts)
        many = (F.sum("rows") > FEW) & (F.min("least") < F.max("most"))
        parts = asked.join(counts.groupBy("column_name", "found", "part").agg(many.alias("many")), ["column_name", "found"], "left")
        added = parts.withColumn("count", F.lit(0).cast("long")).unionByName(counts.drop("rows", "least", "most"), allowMissingColumns=True)
        added = added.withColumn("count", F.sum("count").over(Window.partitionBy("column_name", "found", "part").orderBy("upto"))).where("name is not null")
        running = F.col("below") + F.sum("count").over(Window.partitionBy("step", "column_name", "name").orderBy("part"))
        edge = part_of(F.col("edge"))
        before = F.when(F.col("rank").isNotNull(), F.col("running") < F.col("rank")).when(F.lit(last) & F.col("inclusive"), F.col("part") <= edge)
        before = before.otherwise(F.col("part") < edge)
        asked = added.withColumn("running", running).withColumn("before", before).groupBy(*question).agg(
            F.greatest(F.max("below"), F.max(F.when(F.col("before"), F.col("running")))).alias("below"),
            F.min(F.when(~F.col("before"), F.struct("part", "many"))).alias("next"),
        )
        asked = asked.withColumn("found", F.when(F.col("rank").isNotNull(), F.col("next.part")).otherwise(edge))
        asked = asked.select(*question, "found", "below", (F.col("next.many") & (F.col("next.part") == F.col("found"))).alias("many"))
        asked = cut_lineage(asked, reuse_input=False)
        if last:
            return asked.drop("many")
        bins = F.broadcast(asked.select("column_name", "found").distinct())
        near = stored.withColumn("found", part_of(F.col("value"))).join(bins, ["column_name", "found"], "left_semi")
        last = fineness >= FINEST or asked.where("many").isEmpty()
        asked, fineness = asked.drop("many"), fineness + CLOSER


def extend_fence_history(rows: DataFrame, root: str, columns: list[str] = MEASURES, key: str = "record_id") -> DataFrame:
    """Exact fences after each publication time, and how many earlier verdicts each overturns.

    Every file is stored as counts per value. The quartiles after all new files are looked up
    together, and so are the numbers of earlier values on each side of the fences that moved.
    Returns the whole history: published_at, column_name, n, q1, q3, lower, upper, new_outliers,
    cleared_outliers.
    """
    spark = rows.sparkSession
    history, names = _state(spark, root, "fences")
    new, times = _new_steps(rows, history)
    if not times:
        return history if history is not None else spark.createDataFrame([], _FENCES)
    name = times[-1].strftime("%Y%m%dT%H%M%S%f")
    # Equal rows of a key carry equal times, so no record spans two files.
    long = to_long(distinct_records(new, key, ["step", *columns]), columns, by=["step"]).where("value is not null")
    values = long.groupBy("step", "column_name", "value").agg(F.count("*").alias("count"))
    publish_version(values.repartitionByRange("column_name", "value").sortWithinPartitions("column_name", "value"), f"{root}/values", name)
    kept = ["step", "column_name", "value", "count"]
    stored = spark.read.parquet(f"{root}/values/v-{name}").select(*kept)
    if names:
        stored = stored.unionByName(spark.read.parquet(*[f"{root}/values/{n}" for n in names]).withColumn("step", F.lit(0)).select(*kept))

    # One number per column and new file.
    sizes = {(r["step"], r["column_name"]): r["n"] for r in stored.groupBy("step", "column_name").agg(F.sum("count").alias("n")).collect()}
    totals = {(0, c): sizes.get((0, c), 0) for c in columns}
    for step in range(1, len(times) + 1):
        totals |= {(step, c): totals[step - 1, c] + sizes.get((step, c), 0) for c in columns}
    # The quartiles stand at ranks ceil(n / 4) and ceil(3n / 4).
    ranks = [(step, c, q, step, -(-k * n // 4), None, None) for (step, c), n in totals.items() if step and n for q, k in (("q1", 1), ("q3", 3))]
    found = {(r["step"], r["column_name"], r["name"]): r["found"] for r in look_up(stored, spark.createDataFrame(ranks, _QUESTIONS)).collect()}

    before = {c: (None, None) for c in columns}
    if history is not None:
        latest = history.groupBy("column_name").agg(F.max_by(F.struct("lower", "upper"), "published_at").alias("f"))
        before |= {r["column_name"]: (r["f"]["lower"], r["f"]["upper"]) for r in latest.collect()}
    fences, edges = [], []
    for step, time in enumerate(times, 1):
        for c in columns:
            n, q1, q3 = totals[step, c], found.get((step, c, "q1")), found.get((step, c, "q3"))
            now = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if n else (None, None)
            fences.append((step, time, c, n, q1, q3, *now))
            if before[c][0] is not None and before[c] != now:
                for side, edge in zip(("old_lower", "old_upper", "lower", "upper"), (*before[c], *now)):
                    # Spark orders NaN above all numbers.
                    above = edge != edge
                    edges.append((step, c, side, step - 1, None, float("inf") if above else edge, above or side.endswith("upper")))
            before[c] = now
    known = spark.createDataFrame(fences, f"step int, {_FENCES.rsplit(', ', 2)[0]}")

    # Earlier values between the fences: the old ones, the new ones, and both.
    below = look_up(stored, spark.createDataFrame(edges, _QUESTIONS)).groupBy("step", "column_name").agg(
        *[F.max(F.when(F.col("name") == side, F.col("below"))).alias(f"to_{side}") for side in ("old_lower", "old_upper", "lower", "upper")]
    )
    inside = lambda lower, upper: F.greatest(upper - lower, F.lit(0))
    both = inside(F.greatest("to_lower", "to_old_lower"), F.least("to_upper", "to_old_upper"))
    verdicts = below.select(
        "step", "column_name", (inside(F.col("to_old_lower"), F.col("to_old_upper")) - both).alias("new_outliers"),
        (inside(F.col("to_lower"), F.col("to_upper")) - both).alias("cleared_outliers"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    result = known.join(verdicts, ["step", "column_name"], "left").select(
        "published_at", "column_name", "n", "q1", "q3", "lower", "upper", zero("new_outliers"), zero("cleared_outliers")
    )
    publish_version(result, f"{root}/fences", name)
    return _state(spark, root, "fences")[0]


_FENCES = (
    "published_at timestamp_ntz, column_name string, n bigint, q1 double, q3 double, lower double, upper double, "
    "new_outliers bigint, cleared_outliers bigint"
)


def fence_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fences of the six measures after each published file, and the verdicts that it overturned."""
    return extend_fence_history(payroll(spark, base_dir), scratch_path(spark, "fence-history"))


# ---------------------------------------------------------------- corrections

_LABELS = "value string, count bigint, cluster string, correctness string, rule string"


def _leader_changes(clusters: DataFrame, counts: DataFrame) -> DataFrame:
    """(since, cluster, step): when a cluster changed, and when another label then came to lead it.

    ``clusters`` holds (since, value, cluster) for every step at which a cluster changed, and
    ``counts`` the rows that a step added to a label. Counts only rise, so the highest one so
    far is that of the leader, and only labels that a file holds are looked at.
    """
    joined = clusters.select("value", F.col("since").alias("step"), F.lit(0).cast("long").alias("count"), F.struct("since", "cluster").alias("version"))
    events = counts.join(clusters.select("value").distinct(), "value", "left_semi").select("value", "step", "count", F.lit(None).alias("version"))
    upto = Window.partitionBy("value").orderBy("step").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = joined.unionByName(events).select("value", "step", F.sum("count").over(upto).alias("count"), F.last("version", ignorenulls=True).over(upto).alias("version"))
    events = events.where("version is not null").groupBy("version", "step").agg(F.max(F.struct("count", "value")).alias("lead"))
    order = Window.partitionBy("version").orderBy("step")
    leaders = events.select("version", "step", F.max("lead").over(order)["value"].alias("lead"))
    leaders = leaders.withColumn("before", F.lag("lead").over(order)).where("before is null or before <> lead")
    return leaders.select("version.*", "step")


def extend_correction_history(rows: DataFrame, column: str, root: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Corrections that each publication time added or changed.

    The state holds every label with its count, cluster and correction. New labels are compared
    with each other and with the known ones; known ones are not compared again. Old clusters
    enter as stars around their names, next to the new pairs. A correction can change only when
    its cluster grows or gets another most frequent spelling, so the map is computed for those
    steps and clusters. Also writes the current correction map as a report. Returns the whole
    history: published_at, original, old_correctness, old_rule, correctness, rule.
    """
    spark = rows.sparkSession
    history, names = _state(spark, root, "changes")
    new, times = _new_steps(rows.select("published_at", F.col(column).alias("value")), history)
    if not times:
        return history if history is not None else spark.createDataFrame([], _CHANGES)
    name, steps, by = times[-1].strftime("%Y%m%dT%H%M%S%f"), len(times), ["step"]
    known = spark.read.parquet(f"{root}/labels/{names[-1]}") if names else spark.createDataFrame([], _LABELS)
    counts = cut_lineage(new.where("value is not null").groupBy("step", "value").agg(F.count("*").alias("count")))

    first_seen = counts.groupBy("value").agg(F.min("step").alias("since")).join(known, "value", "left_anti")
    first_seen = cut_lineage(first_seen, reuse_input=False)
    seen = first_seen.unionByName(known.select("value", F.lit(0).alias("since")))
    since = lambda side: seen.select(F.col("value").alias(side), F.col("since").alias(f"{side}_since"))
    pairs = similar_between(first_seen, seen, max_distance=max_distance).join(since("search_name"), "search_name").join(since("map_name"), "map_name")
    pairs = pairs.select("search_name", "map_name", F.greatest("search_name_since", "map_name_since").alias("step"))
    stars = known.where("value <> cluster").select(F.col("value").alias("search_name"), F.col("cluster").alias("map_name"), F.lit(0).alias("step"))
    links = cut_lineage(pairs.unionByName(stars).withColumn("step", F.greatest("step", F.lit(1))), reuse_input=False)
    # Labels that are linked in the end share all their steps; in between they may be apart.
    groups = cut_lineage(L.label_clusters(links).withColumnRenamed("cluster", "group"), reuse_input=False)
    links = links.join(groups.withColumnRenamed("value", "search_name"), "search_name")
    growth = links.select("group", F.col("step").alias("since")).distinct()
    grown = links.join(growth, "group").where("step <= since").select("search_name", "map_name", F.col("since").alias("step"))
    clusters = cut_lineage(L.label_clusters(grown, by=by).withColumnRenamed("step", "since"), reuse_input=False)

    added = counts.unionByName(known.select(F.lit(0).alias("step"), "value", "count"))
    moments = _leader_changes(clusters, added)
    latest = clusters.groupBy("value").agg(F.max_by(F.struct("since", "cluster"), "since").alias("latest")).select("latest.*").distinct()
    moments = moments.unionByName(latest.withColumn("step", F.lit(steps))).distinct()
    clusters = cut_lineage(clusters.join(moments, ["since", "cluster"]).select("step", "value", "cluster"), reuse_input=False)
    upto = Window.partitionBy("value").orderBy("step").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = clusters.select("step", "value", F.lit(0).cast("long").alias("count"), F.lit(True).alias("asked"))
    total = added.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("count", F.sum("count").over(upto)).where("asked").drop("asked")
    members = cut_lineage(L.cluster_members(clusters, total, by=by), reuse_input=False)
    corrections = cut_lineage(L.correction_map(members, L.cluster_differences(members, by=by), by=by), reuse_input=False)

    old = known.where("rule is not null").select(F.lit(0).alias("step"), F.col("value").alias("original"), "correctness", "rule")
    order = Window.partitionBy("original").orderBy("step")
    both = corrections.select("step", "original", "correctness", "rule").unionByName(old)
    both = both.withColumn("old_correctness", F.lag("correctness").over(order)).withColumn("old_rule", F.lag("rule").over(order))
    changed = both.where((F.col("step") > 0) & ~(F.col("correctness").eqNullSafe(F.col("old_correctness")) & F.col("rule").eqNullSafe(F.col("old_rule"))))
    when = F.broadcast(spark.createDataFrame(list(enumerate(times, 1)), "step int, published_at timestamp_ntz"))
    changed = changed.join(when, "step").select("published_at", "original", "old_correctness", "old_rule", "correctness", "rule")

    current = corrections.where(F.col("step") == steps).drop("step")
    write_report(current, f"{root}/corrections", order_by=["original"])
    state = (
        added.groupBy("value").agg(F.sum("count").alias("count"))
        .join(clusters.where(F.col("step") == steps).select("value", "cluster"), "value", "left")
        .join(current.select(F.col("original").alias("value"), "correctness", "rule"), "value", "left")
    )
    publish_version(state, f"{root}/labels", name)
    publish_version(changed, f"{root}/changes", name)
    return _state(spark, root, "changes")[0]


_CHANGES = "published_at timestamp_ntz, original string, old_correctness string, old_rule string, correctness string, rule string"


def correction_map_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agency name corrections that each published file added or changed."""
    return extend_correction_history(payroll(spark, base_dir), LABEL, scratch_path(spark, "correction-history"))
