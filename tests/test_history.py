"""Histories of fences and corrections: continued file by file, and against a fresh computation for each time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tablescrub.operators import labels as L
from tablescrub.operators.fences import iqr_fences
from tablescrub.plans import history as H
from tablescrub.plans import payroll as P


@pytest.fixture(scope="module")
def published(spark):
    rows = P.payroll(spark, data_dir("sf0.001")).persist()
    return rows, [r[0] for r in rows.select("published_at").distinct().orderBy("published_at").collect()]


def upto(rows, time):
    return rows.where(f"published_at <= timestamp_ntz'{time}'")


def test_fence_history(spark, published, scratch_dir):
    rows, times = published
    H.extend_fence_history(upto(rows, times[0]), scratch_dir)
    H.extend_fence_history(upto(rows, times[-2]), scratch_dir)
    got = {(r.published_at, r.column_name): r for r in H.extend_fence_history(rows, scratch_dir).collect()}
    assert len(got) == 6 * len(times)
    assert sorted(map(tuple, H.extend_fence_history(rows, scratch_dir).collect()), key=str) == sorted(map(tuple, got.values()), key=str)
    records = rows.select("record_id", "published_at", *P.MEASURES).distinct().collect()
    before: dict = {}
    for time in times:
        for want in iqr_fences(upto(rows, time).dropDuplicates(["record_id"]), P.MEASURES).collect():
            row = got[time, want.column_name]
            assert row[1:7] == tuple(want)
            values = [r[want.column_name] for r in records if r.published_at < time and r[want.column_name] is not None]
            was = before.get(want.column_name, want)
            out = lambda v, f: f.lower is not None and (v < f.lower or v > f.upper)
            assert row.new_outliers == sum(out(v, want) and not out(v, was) for v in values)
            assert row.cleared_outliers == sum(out(v, was) and not out(v, want) for v in values)
            before[want.column_name] = want


def test_look_up_work_grows_with_values_and_questions(spark, monkeypatch):
    """Two hundred invented files of thirty values each; every file asks for a rank and an edge."""
    files, rng = 200, np.random.default_rng(1)
    values = [np.round(rng.normal(0, 50_000, 30), 2) for _ in range(files)]
    values[7][:3], values[9][:5] = float("inf"), 0.0
    rows = [(i, "pay", float(v), 1) for i, file in enumerate(values, 1) for v in file]
    stored = spark.createDataFrame(rows, "step int, column_name string, value double, count long").groupBy("step", "column_name", "value").agg(F.sum("count").alias("count"))
    edges = [float(values[i // 2][i % 30]) for i in range(files)]
    asked = [(i, "pay", "rank", i, 10 * i, None, None) for i in range(1, files + 1)]
    asked += [(i, "pay", "edge", i, None, edges[i - 1], i % 2 == 0) for i in range(1, files + 1)]
    written, cut = [], H.cut_lineage
    monkeypatch.setattr(H, "cut_lineage", lambda df, **how: written.append(cut(df, **how)) or written[-1])
    got = {(r.step, r.name): r for r in H.look_up(stored, spark.createDataFrame(asked, H._QUESTIONS)).collect()}
    assert len(got) == 2 * files
    for i in range(1, files + 1):
        so_far = np.sort(np.concatenate(values[:i]))
        assert got[i, "rank"].found == so_far[10 * i - 1]
        assert got[i, "edge"].below == np.searchsorted(so_far, edges[i - 1], "right" if i % 2 == 0 else "left")
    assert all(df.count() <= len(rows) for df in written)  # not values times files


def test_corrections_are_computed_only_when_they_can_change(spark, scratch_dir, monkeypatch):
    """Forty invented files repeat two similar names, and one name leads from the first file on."""
    rows = spark.range(40).selectExpr("timestamp_ntz'2024-01-01' + make_dt_interval(int(id)) as published_at", "explode(array('PARKS', 'PARKS', 'PARK')) as agency_name")
    members, differences = [], L.cluster_differences
    monkeypatch.setattr(L, "cluster_differences", lambda m, by=(): members.append(m.count()) or differences(m, by=by))
    got = H.extend_correction_history(rows, "agency_name", scratch_dir).collect()
    assert sorted((r.original, r.correctness, str(r.published_at)[:10]) for r in got) == [("PARK", "PARKS", "2024-01-01"), ("PARKS", "PARKS", "2024-01-01")]
    assert members == [4]  # both names after the first file and after the last


def test_correction_history(spark, published, scratch_dir):
    rows, times = published
    H.extend_correction_history(upto(rows, times[1]), "agency_name", scratch_dir)
    got = {(r.published_at, r.original): tuple(r)[2:] for r in H.extend_correction_history(rows, "agency_name", scratch_dir).collect()}
    want, before = {}, {}
    for time in times:
        now = {r.original: (r.correctness, r.rule) for r in L.label_repair(upto(rows, time), "agency_name")[1].collect()}
        want |= {(time, o): (*before.get(o, (None, None)), *c) for o, c in now.items() if before.get(o) != c}
        before = now
    assert got == want
    report = spark.read.option("header", True).option("escape", '"').csv(f"{scratch_dir}/corrections").collect()
    assert {(r.original, r.correctness, r.rule) for r in report} == {(o, *c) for o, c in before.items()}
