"""Report and table jobs with output paths: what a scheduler or the command line runs.

Reports are small and go out as one CSV file with a header; a rerun replaces them.
Tables go out as Parquet written in parallel. Each job returns what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.text import quote_ident
from tablescrub.operators import clusters as K
from tablescrub.operators import labels as L
from tablescrub.operators.features import scaled_features
from tablescrub.operators.outlier_model import OutlierModel, fit_outlier_model
from tablescrub.session import broadcast_if_small, cut_lineage, scratch_path
from tablescrub.sources.tables import (
    distinct_records,
    normalize_names,
    read_csv,
    select_measures,
    with_row_id,
    write_large_report,
    write_report,
    write_table,
)


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, a CSV file with a header (names normalised, types inferred), or a catalogue table."""
    if "/" not in path and spark.catalog.tableExists(path):
        return spark.table(path)
    if path.endswith(".csv"):
        return normalize_names(read_csv(spark, path))
    return spark.read.parquet(path)


def misspelling_report_job(
    spark: SparkSession,
    input_path: str,
    column: str,
    max_distance: int,
    distribution_out: str,
    corrections_out: str,
    empty_difference: str = L.RULE_STEM,
) -> tuple[DataFrame, DataFrame]:
    """Write the label distribution (sorted by value) and the correction map of ``column``."""
    df = read_input(spark, input_path)
    # The name may be given as the file writes it.
    column = column if column in df.columns else column.replace(" ", "_")
    counts, cmap = L.label_repair(df, column, max_distance, empty_difference)
    cmap = cut_lineage(cmap, reuse_input=False)
    write_report(counts, distribution_out, order_by=["value"])
    write_report(cmap, corrections_out, order_by=["original"])
    return counts, cmap


def choose_k_job(
    spark: SparkSession,
    input_path: str,
    out: str,
    rate: float = 0.0005,
    repeats: int = 5,
    max_k: int = 10,
    id_col: str = "record_id",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write the K sweep (seed, k, elbow_cost, silhouette) for scaled complete records."""
    recs, measures = _records(spark, input_path, id_col, columns)
    feats, _ = scaled_features(recs, measures, id_col)
    sweep = K.sweep_k(feats, id_col, rate=rate, repeats=repeats, max_k=max_k)
    write_report(sweep, out, order_by=["seed", "k"])
    return sweep


def outlier_report_job(
    spark: SparkSession,
    input_path: str,
    k: int,
    outliers_out: str,
    centres_out: str,
    seed: int = 1,
    id_col: str = "record_id",
    columns: Sequence[str] | None = None,
    side: str = "both",
    model_out: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cluster scaled complete records and write the per-cluster distance outliers
    (id, prediction, distances), the centres (prediction, center_list), and on request the
    model with which other jobs judge records."""
    recs, measures = _records(spark, input_path, id_col, columns)
    model, feats = fit_outlier_model(recs, measures, id_col, k, seed)
    if model_out:
        model.save(spark, model_out)
    outliers = cut_lineage(model.judge_features(feats, side).where("outlier").select(id_col, "prediction", "distances"))
    centre_rows = K.centres_frame(spark, model.centres)
    write_large_report(outliers, outliers_out, order_by=[id_col])
    write_report(centre_rows.select("prediction", "center_list"), centres_out, order_by=["prediction"])
    return outliers, centre_rows


def score_job(
    spark: SparkSession, input_path: str, model_path: str, out: str, id_col: str = "record_id", side: str = "both"
) -> DataFrame:
    """Judge records of another table or file with a saved model; writes the outliers as CSV."""
    model = OutlierModel.load(spark, model_path)
    recs, _ = _records(spark, input_path, id_col, [c for c, *_ in model.ranges])
    outliers = cut_lineage(model.judge(recs, side).where("outlier").select(id_col, "prediction", "distances"))
    write_large_report(outliers, out, order_by=[id_col])
    return outliers


#: Partition column of a table stored by label.
LABEL_PART = "label_part"


def store_by_label(df: DataFrame, column: str, path: str, parts: int = 256) -> None:
    """Store a table in partitions by a hash of a label column, so that one label fills one partition."""
    part = F.pmod(F.xxhash64(F.col(quote_ident(column))), F.lit(parts)).cast("int")
    # The extra number keeps a frequent label from passing through one task.
    dealt = df.withColumn(LABEL_PART, part).repartition(F.col(LABEL_PART), F.floor(F.rand(seed=1) * 8))
    dealt.write.mode("overwrite").partitionBy(LABEL_PART).parquet(path)


def correct_stored(spark: SparkSession, path: str, column: str, corrections: DataFrame) -> list[int]:
    """Apply letter-only corrections to a table stored by label, rewriting only partitions that hold one.

    The labels alone are read to find these partitions. Corrected rows stay where they are.
    Returns the partitions rewritten.
    """
    table = spark.read.parquet(path)
    wrong = cut_lineage(
        corrections.where((F.col("rule") == L.RULE_FREQUENCY) & (F.col("original") != F.col("correctness"))), reuse_input=False
    )
    held = table.join(broadcast_if_small(wrong.select(F.col("original").alias(column))), column, "left_semi")
    parts = sorted(r[LABEL_PART] for r in held.select(LABEL_PART).distinct().collect())
    if parts:
        fixed = L.apply_corrections(table.where(F.col(LABEL_PART).isin(parts)), column, wrong)
        fixed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LABEL_PART).parquet(path)
    return parts


def write_table_job(df: DataFrame, out: str) -> DataFrame:
    """Write a result table (replacing an earlier one) and return it as read back."""
    write_table(df, out)
    return df.sparkSession.read.parquet(out)


def _records(spark: SparkSession, input_path: str, id_col: str, columns: Sequence[str] | None):
    """Distinct records and their measures: the named columns, or all of type double.

    A file without the id column gets one. Its values depend on how the file was read, so the
    table that carries them is written once.
    """
    df = read_input(spark, input_path)
    if id_col.lower() not in (c.lower() for c in df.columns):
        df = cut_lineage(with_row_id(df, id_col), reuse_input=False)
    measures = [c.replace(" ", "_") for c in columns] if columns else select_measures(df, id_col)[1]
    return distinct_records(df, id_col, measures), measures


# ---------------------------------------------------------------- payroll jobs
# Each runs a payroll query, writes its outputs to fresh folders under the checkpoint
# root (the cluster's shared folder) and returns the result.


def _payroll_path(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/payroll.parquet"


def payroll_misspelling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agency-name distribution and correction map, written as CSV reports."""
    _, cmap = misspelling_report_job(
        spark, _payroll_path(base_dir), "agency_name", 2,
        scratch_path(spark, "agency-distribution"), scratch_path(spark, "agency-corrections"),
    )
    return cmap


def payroll_title_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job-title distribution and correction map, written as CSV reports."""
    _, cmap = misspelling_report_job(
        spark, _payroll_path(base_dir), "title_description", 2,
        scratch_path(spark, "title-distribution"), scratch_path(spark, "title-corrections"),
    )
    return cmap


def payroll_choose_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The K sweep on the six measures, written as a CSV report."""
    return choose_k_job(spark, _payroll_path(base_dir), scratch_path(spark, "choose-k"), columns=_measures())


def payroll_outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means (K 4, seed 1) distance outliers and centres, written as CSV reports."""
    outliers, _ = outlier_report_job(
        spark, _payroll_path(base_dir), 4, scratch_path(spark, "outliers"), scratch_path(spark, "centres"),
        columns=_measures(),
    )
    return outliers


def payroll_outlier_report_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records unusually far from their K-means centre; measures are chosen by their type."""
    outliers, _ = outlier_report_job(
        spark, _payroll_path(base_dir), 4, scratch_path(spark, "far-outliers"), scratch_path(spark, "far-centres"), side="upper"
    )
    return outliers


def payroll_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete record's cluster and distance; the centres are written as a table."""
    from tablescrub.plans import payroll as P

    feats, _, centres = P._kmeans(spark, base_dir)
    write_table(K.centres_frame(spark, centres), scratch_path(spark, "kmeans-centres"))
    return K.assign(feats, centres).select("record_id", "prediction", "distances")


def _written(name: str, df: DataFrame) -> DataFrame:
    return write_table_job(df, scratch_path(df.sparkSession, name))


def payroll_apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    from tablescrub.plans import payroll as P

    return _written("corrected-payroll", P.apply_corrections(spark, base_dir))


def payroll_title_apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    from tablescrub.plans import payroll as P

    return _written("corrected-titles", P.title_apply_corrections(spark, base_dir))


def payroll_drop_iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    from tablescrub.plans import payroll as P

    return _written("payroll-without-outliers", P.drop_iqr_outliers(spark, base_dir))


def payroll_drop_cluster_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    from tablescrub.plans import payroll as P

    return _written("payroll-without-cluster-outliers", P.drop_cluster_outliers(spark, base_dir))


def payroll_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    from tablescrub.plans import payroll as P

    return _written("payroll-dedup", P.payroll_dedup(spark, base_dir))


def payroll_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    from tablescrub.plans import payroll as P

    return _written("clean-payroll", P.clean_payroll(spark, base_dir))


def payroll_upsert_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the restatement feed and publish the result as the table's new version."""
    from tablescrub.plans import deliveries as D

    root = scratch_path(spark, "payroll-versions")
    D.publish_version(D.payroll_upsert(spark, base_dir), root)
    return D.current_version(spark, root)


def _measures() -> list[str]:
    from tablescrub.plans.payroll import MEASURES

    return MEASURES
