"""Payroll cleaning jobs: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the payroll tables as ``<name>.parquet``: ``payroll`` (published
records, with exact repeats), ``payroll_updates`` (restatement feed), ``deliveries``
(file manifest), ``extract_lines`` (raw text of files not yet loaded) and ``agencies``
(the agency register). The functions compose the operators in ``tablescrub.operators``;
none collects data beyond fences, centres, scores and counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.numeric import nan_to_null
from tablescrub.operators import clusters as K
from tablescrub.operators import labels as L
from tablescrub.operators.features import keyed_sample, min_max_scale, scaled_features
from tablescrub.operators.fences import approx_iqr_fences, drop_outliers, flag_outliers, iqr_fences
from tablescrub.operators.outlier_model import OutlierModel, fit_outlier_model
from tablescrub.operators.similarity import similar_between
from tablescrub.session import cut_lineage
from tablescrub.sources.tables import distinct_records, read_table

# The six pay measures, in report order.
MEASURES = [
    "base_salary",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
]
# The published payroll columns, in table order.
PAYROLL_COLUMNS = [
    "record_id",
    "delivery_id",
    "fiscal_year",
    "payroll_number",
    "agency_name",
    "last_name",
    "first_name",
    "mid_init",
    "agency_start_date",
    "work_location_borough",
    "title_description",
    "leave_status_as_of_june_30",
    "base_salary",
    "pay_basis",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
    "published_at",
]
# The 17 value columns a record carries (published fields, no bookkeeping).
VALUE_COLUMNS = PAYROLL_COLUMNS[2:19]
# Categorical columns checked for variant spellings.
LABEL_COLUMNS = [
    "agency_name",
    "title_description",
    "work_location_borough",
    "leave_status_as_of_june_30",
    "pay_basis",
]
# Pay-basis groups 0 to 3, as typed in the published files.
PAY_BASIS_GROUPS = ["per Annum", "per Hour", "per Day", "Prorated Annual"]

LABEL = "agency_name"
TITLE = "title_description"
MAX_DISTANCE = 2
KMEANS_K = 4
KMEANS_SEED = 1


def payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """All published payroll rows, repeats included."""
    return read_table(spark, base_dir, "payroll")


def records(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per record_id (repeated rows are identical), carrying only ``columns``."""
    return distinct_records(payroll(spark, base_dir), "record_id", columns)


# ---------------------------------------------------------------- label repair


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct agency name, NULL as its own value."""
    return L.value_counts(payroll(spark, base_dir), LABEL)


def label_distribution_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per fiscal year and agency name as typed, to follow variants over time."""
    return L.value_counts(payroll(spark, base_dir), LABEL, by=["fiscal_year"])


def _label_stages(spark: SparkSession, base_dir: str, column: str = LABEL):
    counts = cut_lineage(L.value_counts(payroll(spark, base_dir), column))
    pairs = L.similar_pairs(counts, MAX_DISTANCE)
    return counts, pairs


def similar_label_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs of distinct agency names within edit distance 2."""
    return _label_stages(spark, base_dir)[1]


def label_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each agency name with a similar spelling, listed with all names within distance 2."""
    return L.neighbours(_label_stages(spark, base_dir)[1])


def label_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of transitively similar agency names, named by their smallest member."""
    return L.label_clusters(_label_stages(spark, base_dir)[1])


def _members(spark: SparkSession, base_dir: str, column: str = LABEL) -> DataFrame:
    counts, pairs = _label_stages(spark, base_dir, column)
    clusters = L.label_clusters(pairs)
    return cut_lineage(L.cluster_members(clusters, counts), reuse_input=False)


def cluster_member_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clustered agency name with its cluster and row count."""
    return _members(spark, base_dir)


def cluster_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster: size, the characters not shared by all members, letters only or not."""
    return L.cluster_differences(_members(spark, base_dir))


def most_frequent_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent member of each letters-only cluster."""
    members = _members(spark, base_dir)
    diffs = L.cluster_differences(members).where(F.col("letters_only"))
    return L.most_frequent(members).join(diffs.select("cluster"), "cluster", "left_semi")


def shared_stem(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stem of each cluster differing in non-letters or in nothing."""
    diffs = L.cluster_differences(_members(spark, base_dir)).where(~F.col("letters_only"))
    return L.shared_stem(diffs)


def correction_map(
    spark: SparkSession, base_dir: str, column: str = LABEL, empty_difference: str = L.RULE_STEM
) -> DataFrame:
    """The correction map for one label column: original, correctness, count, rule."""
    members = _members(spark, base_dir, column)
    return L.correction_map(members, L.cluster_differences(members), empty_difference)


def correction_map_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correction map where clusters with no differing character use the most frequent spelling."""
    return correction_map(spark, base_dir, LABEL, L.RULE_FREQUENCY)


def misspelling_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The misspelling report's correction map for agency names (stem rule for empty differences)."""
    return correction_map(spark, base_dir, LABEL)


def title_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The misspelling report's correction map for job titles (long labels, large vocabulary)."""
    return correction_map(spark, base_dir, "title_description")


def all_label_columns_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The correction map of every categorical column, computed together in one job.

    The columns are stacked into (column_name, value), so one scan and one set of
    shuffles serve all of them; labels of different columns never pair.
    """
    src = payroll(spark, base_dir)
    stacked = src.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in LABEL_COLUMNS])
        )
    )
    by = ["column_name"]
    counts = cut_lineage(L.value_counts(stacked, "label", by=by))
    pairs = L.similar_pairs(counts, MAX_DISTANCE, by=by)
    clusters = L.label_clusters(pairs, by=by)
    members = cut_lineage(L.cluster_members(clusters, counts, by=by), reuse_input=False)
    diffs = L.cluster_differences(members, by=by)
    return L.correction_map(members, diffs, by=by)


def _frequency_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return misspelling_corrections(spark, base_dir).where(F.col("rule") == L.RULE_FREQUENCY)


def apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payroll row with letter-only agency name corrections applied."""
    return L.apply_corrections(payroll(spark, base_dir), LABEL, _frequency_map(spark, base_dir))


def corrected_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per agency name after the letter-only corrections."""
    return _corrected_counts(spark, base_dir, LABEL)


def title_apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payroll row with letter-only job title corrections applied."""
    return L.apply_corrections(payroll(spark, base_dir), TITLE, title_corrections(spark, base_dir))


def corrected_title_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per job title after the letter-only corrections."""
    return _corrected_counts(spark, base_dir, TITLE)


def _corrected_counts(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    """Correct the counted values rather than the rows: the result is the same."""
    counts, corrections = L.label_repair(payroll(spark, base_dir), column, MAX_DISTANCE)
    return L.apply_corrections(counts, "value", corrections).groupBy("value").agg(F.sum("count").alias("count"))


def stem_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stem-rule clusters for a person to review before any rewrite."""
    counts = cut_lineage(L.value_counts(payroll(spark, base_dir), LABEL))
    members = cut_lineage(L.cluster_members(L.label_clusters(L.similar_pairs(counts, MAX_DISTANCE)), counts), reuse_input=False)
    cmap = L.correction_map(members, L.cluster_differences(members))
    stems = (
        members.join(cmap.select(F.col("original").alias("value"), "correctness", "rule"), "value")
        .where(F.col("rule") == L.RULE_STEM)
        .groupBy("cluster")
        .agg(
            F.first("correctness").alias("correctness"),
            F.count(F.lit(1)).alias("members"),
            F.sum("count").alias("n_rows"),
        )
    )
    present = counts.where("value is not null").select(F.col("value").alias("correctness"))
    flagged = stems.join(present.withColumn("__in", F.lit(True)), "correctness", "left")
    return flagged.select(
        "cluster",
        "correctness",
        F.col("members").cast("long"),
        F.col("n_rows").cast("long"),
        F.coalesce("__in", F.lit(False)).alias("in_data"),
    )


def payroll_number_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agency codes whose rows carry more than one agency name spelling."""
    pairs = (
        payroll(spark, base_dir)
        .where(F.col("payroll_number").isNotNull() & F.col(LABEL).isNotNull())
        .groupBy("payroll_number", LABEL)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    per_code = pairs.groupBy("payroll_number").agg(
        F.count(F.lit(1)).alias("labels"),
        F.sum("cnt").alias("n_rows"),
        # Most rows first, then the smallest label.
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(LABEL).alias("label"))).alias("top"),
    )
    return per_code.where(F.col("labels") >= 2).select(
        "payroll_number",
        F.col("labels").cast("long"),
        F.col("n_rows").cast("long"),
        F.col("top.label").alias("top_label"),
        (-F.col("top.neg")).cast("long").alias("top_rows"),
    )


def register_label_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, name) pairs of payroll that the agency register does not confirm."""
    pairs = (
        payroll(spark, base_dir)
        .where(F.col("payroll_number").isNotNull() & F.col(LABEL).isNotNull())
        .groupBy("payroll_number", LABEL)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    register = read_table(spark, base_dir, "agencies").select(
        "payroll_number", F.col("agency_name").alias("official_name")
    )
    joined = pairs.join(register, "payroll_number", "left")
    return joined.where(F.col("official_name").isNull() | (F.col(LABEL) != F.col("official_name"))).select(
        "payroll_number", LABEL, "official_name", F.col("n_rows").cast("long")
    )


def new_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agency names first seen in a fiscal year, with the nearest earlier spelling."""
    src = payroll(spark, base_dir).where(F.col(LABEL).isNotNull())
    y0 = src.agg(F.min("fiscal_year")).first()[0]
    per_year = src.groupBy(F.col(LABEL).alias("label"), "fiscal_year").agg(F.count(F.lit(1)).alias("n_rows"))
    first = cut_lineage(per_year.groupBy("label").agg(F.min("fiscal_year").alias("first_year")))
    new = (
        first.where(F.col("first_year") > F.lit(y0))
        .join(per_year, "label")
        .where(F.col("fiscal_year") == F.col("first_year"))
        .select("fiscal_year", "label", "n_rows")
    )
    # Names of the first year are nobody's successors, so they only need to be known.
    values = first.select(F.col("label").alias("value"), "first_year")
    pairs = similar_between(values.where(F.col("first_year") > F.lit(y0)), values, max_distance=MAX_DISTANCE)
    older = first.select(F.col("label").alias("map_name"), F.col("first_year").alias("other_year"))
    cand = (
        pairs.join(older, "map_name")
        .join(first.select(F.col("label").alias("search_name"), "first_year"), "search_name")
        .where(F.col("other_year") < F.col("first_year"))
        .groupBy(F.col("search_name").alias("label"))
        .agg(F.min(F.struct(F.col("levenshtein").alias("d"), F.col("map_name").alias("m"))).alias("best"))
    )
    return new.join(cand, "label", "left").select(
        F.col("fiscal_year").cast("int"),
        "label",
        F.col("n_rows").cast("long"),
        F.col("best.m").alias("nearest"),
        F.col("best.d").cast("int").alias("distance"),
    )


def restatement_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agency names received in a restatement before any file published them, with the nearest
    spelling published by then."""
    part = lambda name, key: read_table(spark, base_dir, name).select(F.lit(name).alias("feed"), F.col(key).alias("change"), F.col(LABEL).alias("label"), "received_at")
    changes = part("payroll_updates", "update_id").unionByName(part("name_restatements", "restatement_id")).where("label is not null")
    received = cut_lineage(
        changes.groupBy("feed", "change", "label").agg(F.min("received_at").alias("received_at"))
        .groupBy("label").agg(F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("n_changes"))
    )
    published = cut_lineage(
        payroll(spark, base_dir).where(F.col(LABEL).isNotNull()).groupBy(F.col(LABEL).alias("spelling")).agg(F.min("published_at").alias("first_published"))
    )
    by_then = F.col("first_published") <= F.col("first_received")
    new = received.join(published, (F.col("label") == F.col("spelling")) & by_then, "left_anti")
    nearest = (
        similar_between(new.select(F.col("label").alias("value")), published.select(F.col("spelling").alias("value")), max_distance=MAX_DISTANCE)
        .join(new.select(F.col("label").alias("search_name"), "first_received"), "search_name")
        .join(published.withColumnRenamed("spelling", "map_name"), "map_name")
        .where(by_then)
        .groupBy(F.col("search_name").alias("label"))
        .agg(F.min(F.struct("levenshtein", "map_name")).alias("best"))
    )
    return new.join(nearest, "label", "left").select(
        "label", "first_received", F.col("n_changes").cast("long"), F.col("best.map_name").alias("nearest"), F.col("best.levenshtein").alias("distance")
    )


# ---------------------------------------------------------------- record hygiene


def payroll_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record_id with all its columns."""
    return distinct_records(payroll(spark, base_dir), "record_id").select(*PAYROLL_COLUMNS)


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered as more than one identical row, with their copy count."""
    return (
        payroll(spark, base_dir)
        .groupBy("record_id")
        .agg(F.first("delivery_id").alias("delivery_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records published more than a year after their fiscal year ended (June 30)."""
    recs = records(spark, base_dir, ["fiscal_year", "published_at"])
    year_end = F.make_timestamp_ntz(
        F.col("fiscal_year"), F.lit(6), F.lit(30), F.lit(0), F.lit(0), F.lit(0)
    )
    seconds = F.timestamp_diff("SECOND", year_end, F.col("published_at"))
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return recs.select("record_id", "fiscal_year", "published_at", days.alias("days_late")).where(
        F.col("days_late") > 365
    )


def _as_text(df: DataFrame) -> DataFrame:
    """(column_name, v): every cell as text, one row per cell; NaN is one value, -0.0 is 0.0.

    A narrow fan-out that lets one grouped aggregation serve every column, instead of one
    distinct-count buffer (or one sketch) per column in a single wide aggregate.
    """
    cells = []
    for c, t in df.dtypes:
        col = F.col(c)
        if t in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        cells.append(F.struct(F.lit(c).alias("column_name"), col.cast("string").alias("v")))
    return df.select(F.inline(F.array(*cells)))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, NaNs, distinct values and numeric range of every payroll column.

    Counts and ranges come from one wide aggregation; distinct values from one grouped
    aggregation over (column, value) pairs, deduplicated map-side before the shuffle.
    """
    src = payroll(spark, base_dir)
    types = dict(src.dtypes)
    numeric = ("int", "bigint", "double", "smallint", "tinyint", "float")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in src.columns:
        col = F.col(c)
        aggs.append(F.sum(F.when(col.isNull(), 1).otherwise(0)).alias(f"{c}__nulls"))
        nan = F.isnan(col) if types[c] in ("double", "float") else F.lit(False)
        aggs.append(F.sum(F.when(nan, 1).otherwise(0)).alias(f"{c}__nans"))
        v = nan_to_null(col.cast("double")) if types[c] in numeric else F.lit(None).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = src.agg(*aggs).first()
    basics = spark.createDataFrame(
        [
            (c, int(row["__rows"]), int(row[f"{c}__nulls"] or 0), int(row[f"{c}__nans"] or 0),
             row[f"{c}__min"], row[f"{c}__max"])
            for c in src.columns
        ],
        "column_name string, n_rows bigint, nulls bigint, nans bigint, min_value double, max_value double",
    )
    distinct = (
        _as_text(src)
        .where(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("__c"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = basics.join(distinct, "column_name", "left")
    return out.select(
        "column_name", "n_rows", "nulls", "nans",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value", "max_value",
    )


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every column from HyperLogLog++ sketches.

    One sketch per column, built map-side in a single grouped aggregation; relative
    standard error 1%.
    """
    est = _as_text(payroll(spark, base_dir)).groupBy("column_name").agg(
        F.approx_count_distinct("v", 0.01).alias("approx_distinct")
    )
    return est.select("column_name", F.col("approx_distinct").cast("long"))


def approx_top_labels(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent agency names and their row counts.

    Counting is pre-aggregated map-side and the top k are kept per partition before
    the final merge, so no stage holds more than k rows per task beyond the counts.
    """
    counts = (
        payroll(spark, base_dir)
        .where(F.col(LABEL).isNotNull())
        .groupBy(F.col(LABEL).alias("label"))
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    return counts.orderBy(F.col("approx_rows").desc(), F.col("label").asc()).limit(k)


def keyed_sample_records(spark: SparkSession, base_dir: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of record ids: each kept by a hash of its id and the seed."""
    ids = payroll(spark, base_dir).select("record_id").distinct()
    return keyed_sample(ids, "record_id", rate, seed)


# ---------------------------------------------------------------- fences


def _measure_records(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    return records(spark, base_dir, (extra or []) + MEASURES)


def measure_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interquartile fences of each measure over the distinct records."""
    return iqr_fences(_measure_records(spark, base_dir), MEASURES)


def measure_fences_by_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact fences of each measure within each agency name as typed (NULL is a group)."""
    return iqr_fences(_measure_records(spark, base_dir, [LABEL]), MEASURES, by=[LABEL])


def approx_measure_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fences from quartile sketches with rank error at most 0.0001 n."""
    return approx_iqr_fences(_measure_records(spark, base_dir), MEASURES)


def _flagged(spark: SparkSession, base_dir: str, by: list[str] | None = None) -> DataFrame:
    return flagged_records(payroll(spark, base_dir), by)


def flagged_records(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each record's measures and which of them are outlying, against all records or its group.

    A table stored in buckets by record_id is not shuffled to find its repeated rows.
    """
    by = by or []
    recs = distinct_records(rows, "record_id", [*by, *MEASURES])
    return flag_outliers(recs, MEASURES, iqr_fences(recs, MEASURES, by=by), by=by)


def outliers_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with an interquartile outlier in at least one measure."""
    return _flagged(spark, base_dir).where(F.col("n_outlying") > 0).select(
        "record_id", "n_outlying", "outlying_columns"
    )


def outliers_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records outlying in all six measures at once."""
    return _flagged(spark, base_dir).where(F.col("n_outlying") == len(MEASURES)).select(
        "record_id", *MEASURES
    )


def outliers_by_agency_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records outlying against the fences of their own agency name and fiscal year."""
    flagged = _flagged(spark, base_dir, by=[LABEL, "fiscal_year"])
    return flagged.where(F.col("n_outlying") > 0).select("record_id", LABEL, "fiscal_year", "outlying_columns")


def outliers_by_pay_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records outlying against the fences of their own pay basis."""
    flagged = _flagged(spark, base_dir, by=["pay_basis"])
    return flagged.where(F.col("n_outlying") > 0).select("record_id", "pay_basis", "outlying_columns")


def approx_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records outside the sketch-based fences in any measure."""
    recs = _measure_records(spark, base_dir)
    fences = approx_iqr_fences(recs, MEASURES)
    flagged = flag_outliers(recs, MEASURES, fences)
    return flagged.where(F.col("n_outlying") > 0).select("record_id", "outlying_columns")


def drop_iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records with no interquartile outlier, all columns unchanged."""
    recs = payroll_dedup(spark, base_dir)
    fences = iqr_fences(recs, MEASURES)
    kept = flag_outliers(recs, MEASURES, fences).where(F.col("n_outlying") == 0)
    return kept.select(*PAYROLL_COLUMNS)


def outlier_rate_by_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of records with an outlier, per corrected agency name."""
    recs = _measure_records(spark, base_dir, [LABEL])
    fences = iqr_fences(recs, MEASURES)
    flagged = flag_outliers(recs, MEASURES, fences)
    corrected = L.apply_corrections(
        flagged.select("record_id", LABEL, "n_outlying"), LABEL, _frequency_map(spark, base_dir)
    )
    per = corrected.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("n_outlying") > 0, 1).otherwise(0)).alias("outliers"),
    )
    return per.select(
        LABEL,
        F.col("records").cast("long"),
        F.col("outliers").cast("long"),
        (F.col("outliers") / F.col("records")).alias("rate"),
    )


def corrected_agency_pay_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base salary fences per corrected agency name and pay basis."""
    recs = records(spark, base_dir, [LABEL, "pay_basis", "base_salary"])
    corrected = L.apply_corrections(recs, LABEL, _frequency_map(spark, base_dir))
    fences = iqr_fences(corrected, ["base_salary"], by=[LABEL, "pay_basis"])
    return fences.select(LABEL, "pay_basis", "n", "q1", "q3", "lower", "upper")


def clean_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records with letter-only agency corrections applied and outlier records dropped.

    Fences come from the uncorrected measures (corrections touch only the label).
    """
    kept = drop_iqr_outliers(spark, base_dir)
    return L.apply_corrections(kept, LABEL, _frequency_map(spark, base_dir))


# ---------------------------------------------------------------- scaling and clustering


def min_max_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measure of each distinct record scaled to [0, 1], rounded to 5 places."""
    return min_max_scale(_measure_records(spark, base_dir), MEASURES, keep=["record_id"])


def prepared_features(spark: SparkSession, base_dir: str, keep: list[str] | None = None):
    """Complete distinct records with their scaled six-measure vector, and the ranges used."""
    recs = _measure_records(spark, base_dir, keep or [])
    feats, ranges = scaled_features(recs, MEASURES, "record_id", keep=keep or [])
    return feats, ranges


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """(record_id, features) for every complete record."""
    return prepared_features(spark, base_dir)[0]


def _kmeans(spark: SparkSession, base_dir: str):
    feats, ranges = prepared_features(spark, base_dir)
    feats = cut_lineage(feats)
    centres = K.fit_kmeans(feats, KMEANS_K, seed=KMEANS_SEED)
    return feats, ranges, centres


def kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete record's K-means cluster (K 4, seed 1) and distance to its centre."""
    feats, _, centres = _kmeans(spark, base_dir)
    return K.assign(feats, centres).select("record_id", "prediction", "distances")


def cluster_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The K-means centres (K 4, seed 1) in scaled units."""
    _, _, centres = _kmeans(spark, base_dir)
    return K.centres_frame(spark, centres)


def _distance_outliers(assigned: DataFrame, side: str = "both") -> DataFrame:
    fences = iqr_fences(assigned, ["distances"], by=["prediction"])
    flagged = flag_outliers(assigned, ["distances"], fences, by=["prediction"], side=side)
    return flagged.where(F.col("n_outlying") > 0).select("record_id", "prediction", "distances")


def outlier_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> OutlierModel:
    """The saved model, or one fitted to all complete records (K 4, seed 1)."""
    if model_path:
        return OutlierModel.load(spark, model_path)
    return fit_outlier_model(_measure_records(spark, base_dir), MEASURES, "record_id", KMEANS_K, KMEANS_SEED)[0]


def cluster_outliers(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Records unusually far from or near their K-means centre (per-cluster fences)."""
    judged = outlier_model(spark, base_dir, model_path).judge(_measure_records(spark, base_dir))
    return judged.where("outlier").select("record_id", "prediction", "distances")


def choose_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elbow cost and silhouette for seeds 0..4 and K 2..10 on 0.05% keyed samples."""
    feats, _ = prepared_features(spark, base_dir)
    return K.sweep_k(feats, "record_id", rate=0.0005, repeats=5, max_k=10)


def drop_cluster_outliers(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Distinct records minus the K-means outliers; incomplete records are kept."""
    out = cluster_outliers(spark, base_dir, model_path).select("record_id")
    return drop_outliers(payroll_dedup(spark, base_dir), out, "record_id").select(*PAYROLL_COLUMNS)


def _grouped_features(spark: SparkSession, base_dir: str):
    feats, _ = prepared_features(spark, base_dir, keep=["pay_basis"])
    idx = F.array_position(F.array(*[F.lit(g) for g in PAY_BASIS_GROUPS]), F.col("pay_basis"))
    # Checkpointed, then cached: the Lloyd rounds and distance passes re-read it, and a
    # cached copy of a short plan is cheap to look up and to scan.
    grouped = cut_lineage(feats.withColumn("own_group", F.when(idx > 0, (idx - 1).cast("int"))))
    centres = K.group_means(grouped, "own_group", len(PAY_BASIS_GROUPS), len(MEASURES))
    return grouped, centres


def _group_distances(spark: SparkSession, base_dir: str, distance_type: str = "float") -> DataFrame:
    grouped, centres = _grouped_features(spark, base_dir)
    dist = K.distance_to(grouped, centres, "own_group")
    return grouped.where(F.col("own_group").isNotNull()).select(
        "record_id", F.col("own_group").alias("prediction"), dist.cast(distance_type).alias("distances"), "features"
    )


def group_center_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each complete record to its pay-basis group centre (32-bit float)."""
    return _group_distances(spark, base_dir).select("record_id", "prediction", "distances")


def group_clustering_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed squared distance to the group centre, per pay-basis group."""
    return K.group_costs(_group_distances(spark, base_dir, "double"))


def group_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared-Euclidean silhouette of the pay-basis grouping."""
    grouped, _ = _grouped_features(spark, base_dir)
    return K.silhouette(grouped.where(F.col("own_group").isNotNull()), len(MEASURES), prediction_col="own_group")


def group_distance_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records unusually far from or close to their pay-basis group centre."""
    return _distance_outliers(_group_distances(spark, base_dir).select("record_id", "prediction", "distances"))


def group_distance_outliers_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records unusually far from their pay-basis group centre (upper fence only)."""
    assigned = _group_distances(spark, base_dir).select("record_id", "prediction", "distances")
    return _distance_outliers(assigned, side="upper")


def nearest_center_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete record's nearest pay-basis group centre next to its own group."""
    grouped, centres = _grouped_features(spark, base_dir)
    present = [c for c in centres if c is not None]
    numbers = [j for j, c in enumerate(centres) if c is not None]
    near = K.nearest_centre(F.col("features"), present)
    remap = F.element_at(F.array(*[F.lit(j) for j in numbers]), near["prediction"] + 1)
    return grouped.select(
        "record_id",
        F.col("own_group").cast("int").alias("own_group"),
        remap.cast("int").alias("prediction"),
        F.sqrt(near["sq"]).alias("distances"),
    )


def kmeans_fixed_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means run to convergence from the pay-basis group centres."""
    grouped, centres = _grouped_features(spark, base_dir)
    final, _ = K.lloyd(grouped, centres, len(MEASURES))
    present = [c for c in final if c is not None]
    numbers = [j for j, c in enumerate(final) if c is not None]
    near = K.nearest_centre(F.col("features"), present)
    remap = F.element_at(F.array(*[F.lit(j) for j in numbers]), near["prediction"] + 1)
    return grouped.select(
        "record_id", remap.cast("int").alias("prediction"), F.sqrt(near["sq"]).alias("distances")
    )


def approx_similar_title_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of job titles within edit distance 2 over a large vocabulary.

    The partition-based join is exact, so it returns every true pair; its cost follows
    the vocabulary and the shared-segment candidates, never all pairs.
    """
    return _label_stages(spark, base_dir, "title_description")[1]


def outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure: exact fences and how many distinct records lie below, above, or are NaN.

    The fences are six rows, so they are read back and the counts for all measures come
    from one more aggregation over the records.
    """
    recs = _measure_records(spark, base_dir)
    fences = iqr_fences(recs, MEASURES)
    rows = {r["column_name"]: r for r in fences.collect()}
    aggs = []
    for c in MEASURES:
        x = F.col(c)
        lo = F.lit(rows[c]["lower"]).cast("double")
        hi = F.lit(rows[c]["upper"]).cast("double")
        finite = x.isNotNull() & ~F.isnan(x)
        aggs += [
            F.sum(F.when(finite & (x < lo), 1).otherwise(0)).alias(f"{c}__below"),
            F.sum(F.when(finite & (x > hi), 1).otherwise(0)).alias(f"{c}__above"),
            F.sum(F.when(F.isnan(x), 1).otherwise(0)).alias(f"{c}__nan"),
        ]
    counts = recs.agg(*aggs).first()
    out = [
        (
            c, rows[c]["n"], rows[c]["q1"], rows[c]["q3"], rows[c]["lower"], rows[c]["upper"],
            int(counts[f"{c}__below"] or 0), int(counts[f"{c}__above"] or 0), int(counts[f"{c}__nan"] or 0),
        )
        for c in MEASURES
    ]
    return spark.createDataFrame(
        out,
        "column_name string, n bigint, q1 double, q3 double, lower double, upper double, "
        "below bigint, above bigint, nan bigint",
    )
