"""Streaming jobs: results equal the batch jobs, across micro-batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablescrub.operators import labels as L
from tablescrub.plans import deliveries as D
from tablescrub.plans.payroll import MEASURES, VALUE_COLUMNS
from tablescrub.streaming import jobs as S


def _write_parts(df, folder, order_col, parts):
    """Append ``df`` to ``folder`` as ``parts`` files in ``order_col`` order."""
    rows = df.orderBy(order_col).collect()
    step = max(1, -(-len(rows) // parts))
    for i in range(0, len(rows), step):
        df.sparkSession.createDataFrame(rows[i:i + step], df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_label_counts_survive_restart(spark, scratch_dir):
    # Made-up rows: a handful of labels with repeats and NULLs.
    data = spark.createDataFrame(
        [(i, ["A", "B", None, "A", "C"][i % 5]) for i in range(60)], "seq bigint, agency_name string"
    )
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    first, second = data.where("seq < 25"), data.where("seq >= 25")
    _write_parts(first, src, "seq", 3)
    S.run_available(S.start_label_counts(S.file_stream(spark, src, data.schema, 1), "agency_name", out, ckpt))
    _write_parts(second, src, "seq", 2)
    S.run_available(S.start_label_counts(S.file_stream(spark, src, data.schema, 1), "agency_name", out, ckpt))
    got = {r["value"]: r["count"] for r in S.read_label_counts(spark, out).collect()}
    want = {r["value"]: r["count"] for r in L.value_counts(data, "agency_name").collect()}
    assert got == want


def test_corrections_stream_equals_batch(spark, scratch_dir):
    data = spark.createDataFrame(
        [(i, ["BOARD OF CORRECTION", "BOARD OF CORRECTIONS", None, "BOARD OF CORRECTION"][i % 4]) for i in range(40)],
        "seq bigint, agency_name string",
    )
    _, cmap = L.label_repair(data, "agency_name")
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    _write_parts(data.where("seq < 20"), src, "seq", 2)
    S.run_available(S.start_corrections(S.file_stream(spark, src, data.schema, 1), "agency_name", cmap, out, ckpt))
    _write_parts(data.where("seq >= 20"), src, "seq", 2)
    S.run_available(S.start_corrections(S.file_stream(spark, src, data.schema, 1), "agency_name", cmap, out, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "agency_name").collect())
    want = sorted(tuple(r) for r in L.apply_corrections(data, "agency_name", cmap).collect())
    assert got == want


@pytest.mark.parametrize(("merge_every", "versions"), [(1, 3), (2, 2), (20, 1)])
def test_upsert_stream_merges_every_batch(spark, sf0001, scratch_dir, merge_every, versions):
    base = spark.read.parquet(f"{sf0001}/payroll.parquet").dropDuplicates(["record_id"])
    feed = spark.read.parquet(f"{sf0001}/payroll_updates.parquet")
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "table", "ckpt"))
    # Deliver the newest changes first, then everything again: late changes lose, repeats count once.
    newest = feed.where(F.col("changed_at") > F.lit("2023-01-01").cast("timestamp_ntz"))
    for part in (newest, feed):
        part.coalesce(1).write.mode("append").parquet(src)
        S.run_available(S.start_upserts(S.file_stream(spark, src, feed.schema), base, table, ckpt, merge_every=merge_every))
        want = D.merge_changes(base, part)
        assert sorted(map(tuple, S.merged_table(spark, table).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert len(D.table_versions(spark, table)) == versions


def test_unfinished_version_is_not_read(spark, scratch_dir):
    root = os.path.join(scratch_dir, "versions")
    D.publish_version(spark.range(3), root)
    unfinished = D.publish_version(spark.range(9), root)
    os.remove(os.path.join(unfinished, "_SUCCESS"))  # as if its writer had died
    assert D.current_version(spark, root).count() == 3


def test_fence_flags_keep_late_rows_across_restarts(spark, scratch_dir):
    rows = [(1, "2024-05-02 00:00:00", 99.0), (2, "2024-05-02 00:00:00", 5.0), (1, "2024-05-02 00:00:00", 99.0)]
    late = [(3, "2024-01-01 00:00:00", -7.0), (1, "2024-05-02 00:00:00", 99.0), (4, "2024-04-30 00:00:00", float("nan"))]
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    for part in (rows, late, late):
        df = spark.createDataFrame(part, "record_id long, at string, pay double").selectExpr("record_id", "cast(at as timestamp_ntz) published_at", "pay")
        df.coalesce(1).write.mode("append").parquet(src)
        S.run_available(S.start_fence_flags(S.file_stream(spark, src, df.schema, 1), {"pay": (0.0, 10.0)}, out, ckpt, columns=["pay"]))
    assert sorted(r.record_id for r in spark.read.parquet(out).collect()) == [1, 3, 4]


def test_extract_stream_remembers_headers(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    deliveries = spark.read.parquet(f"{sf0001}/deliveries.parquet")
    src, out, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "q", "ckpt"))
    ordered = lines.withColumn("__o", F.col("delivery_id") * 1_000_000 + F.col("line_no"))
    # Several files per delivery, so a header and its lines land in different micro-batches;
    # the first files hold lines whose headers come only later.
    _write_parts(ordered.where("line_no between 20 and 59"), src, "__o", 3)
    _write_parts(ordered.where("line_no < 20"), src, "__o", 3)
    schema = ordered.schema
    S.run_available(S.start_extract_load(S.file_stream(spark, src, schema, 3), deliveries, out, quarantine, ckpt))
    _write_parts(ordered.where("line_no >= 60"), src, "__o", 3)
    S.run_available(S.start_extract_load(S.file_stream(spark, src, schema, 3), deliveries, out, quarantine, ckpt))
    got = spark.read.schema(S.loaded_schema()).parquet(out).select("delivery_id", "line_no", *VALUE_COLUMNS)
    want = D.extract_rows(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_resumable_load_restarts_cleanly(spark, sf0001, scratch_dir):
    table = os.path.join(scratch_dir, "loaded")
    want = sorted(map(tuple, D.extract_rows(spark, sf0001).collect()), key=str)
    D.resumable_load(spark, sf0001, table, stop_after=0)
    # A half-written file from an interrupted attempt must not be read or kept.
    first = D.classified_lines(spark, sf0001).where("status = 'accept'").select("delivery_id").first()["delivery_id"]
    spark.createDataFrame([(1,)], "line_no bigint").write.mode("overwrite").parquet(f"{table}/data/delivery_id={first}")
    assert D.read_committed(spark, table).count() == 0
    got = D.resumable_load(spark, sf0001, table)
    assert sorted(map(tuple, got.collect()), key=str) == want
    again = D.resumable_load(spark, sf0001, table)
    assert sorted(map(tuple, again.collect()), key=str) == want


def test_many_files_load_in_few_jobs(spark, scratch_dir):
    """Forty invented files, one of them without a good line, load as fast as one, with a commit each."""
    header = ",".join(VALUE_COLUMNS)
    good = ",".join("1" if c in D.INTEGER_FIELDS or c in MEASURES else "x" for c in VALUE_COLUMNS)
    lines = [(i, n, text) for i in range(40) for n, text in ((1, header), (2, good if i else "bad"), (3, good if i else "bad"))]
    spark.createDataFrame(lines, "delivery_id long, line_no long, line string").write.parquet(f"{scratch_dir}/extract_lines.parquet")
    files = spark.range(40).selectExpr("id as delivery_id", "'raw_csv' as channel", "timestamp_ntz'2024-01-01' as delivered_at")
    files.write.parquet(f"{scratch_dir}/deliveries.parquet")
    table = os.path.join(scratch_dir, "loaded")
    # An interrupted attempt at the file that has no good line.
    spark.createDataFrame([(9,)], "line_no bigint").write.parquet(f"{table}/data/delivery_id=0")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("many-files", "load")
    assert D.resumable_load(spark, scratch_dir, table, stop_after=15).count() == 2 * 14
    assert D.committed_deliveries(spark, table).count() == 15
    got = D.resumable_load(spark, scratch_dir, table).select("delivery_id", "line_no").collect()
    jobs = len(tracker.getJobIdsForGroup("many-files"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, got)) == [(i, n) for i in range(1, 40) for n in (2, 3)]
    assert D.committed_deliveries(spark, table).count() == 40
    assert jobs < 80
