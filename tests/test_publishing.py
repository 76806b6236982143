"""Stored layouts, saved models, numbered rows and single files, on small tables made up for the tests."""

from __future__ import annotations

import csv
import os

from compare import data_dir
from tablescrub.operators import labels as L
from tablescrub.operators.clusters import assign, fit_kmeans
from tablescrub.plans import payroll as P
from tablescrub.plans import publish as B
from tablescrub.plans import reports as R
from tablescrub.session import cut_lineage
from tablescrub.sources.tables import with_consecutive_id, write_bucketed, write_large_report


def test_consecutive_ids_follow_the_order_alone(spark):
    rows = spark.createDataFrame([(i * 7 % 1000, f"r{i}") for i in range(1000)], "key long, name string")
    for parts in (1, 13):
        got = with_consecutive_id(rows.repartition(parts), "n", ["key"], start=5).collect()
        assert sorted((r.n, r.key) for r in got) == [(k + 5, k) for k in range(1000)]
    assert with_consecutive_id(rows.limit(0), "n", ["key"]).count() == 0


def test_large_report_is_one_sorted_file(spark, scratch_dir):
    rows = [(i * 37 % 500, f' a "{i}", b ') for i in range(500)]
    path = f"{scratch_dir}/report"
    for count in (500, 400, 0):  # each replaces the one before
        write_large_report(spark.createDataFrame(rows[:count], "id long, text string").repartition(7), path, ["id"])
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert files == ["part-00000.csv"]
        with open(f"{path}/part-00000.csv", newline="", encoding="utf-8") as file:
            assert list(csv.reader(file)) == [["id", "text"], *([str(i), t] for i, t in sorted(rows[:count]))]


def test_payroll_file_reads_back(spark, scratch_dir):
    kinds = dict(P.payroll(spark, data_dir("sf0.001")).dtypes)
    row = {c: {"double": 0.1, "string": "x"}.get(kinds[c], 7) for c in P.VALUE_COLUMNS}
    made = [
        {**row, "record_id": 3, "base_salary": 12345678.9, "total_other_pay": -1e-7, "last_name": 'A "B",\nC', "mid_init": ""},
        {**row, "record_id": 1, "base_salary": 68000.0, "ot_hours": None, "agency_name": None, "regular_hours": 2e23},
    ]
    schema = ", ".join(f"{c} {kinds.get(c, 'long')}" for c in ["record_id", *P.VALUE_COLUMNS])
    frame = spark.createDataFrame([tuple(r[c] for c in ["record_id", *P.VALUE_COLUMNS]) for r in made], schema)
    path = f"{scratch_dir}/payroll.csv"
    for _ in range(2):
        lines = sorted(B.write_payroll_csv(frame, path).collect())
    assert [(r.line_no, r.record_id) for r in lines] == [(1, None), (2, 1), (3, 3)]
    with open(path, newline="", encoding="utf-8") as file:
        assert file.read() == "".join(f"{r.line}\n" for r in lines)
    with open(path, newline="", encoding="utf-8") as file:
        read = [dict(zip(P.VALUE_COLUMNS, r)) for r in list(csv.reader(file))[1:]]
    assert read[0]["base_salary"] == "68000.0" and read[0]["ot_hours"] == "" and read[0]["regular_hours"] == "2" + "0" * 23 + ".0"
    assert read[1]["base_salary"] == "12345678.9" and read[1]["total_other_pay"] == "-0.0000001" and read[1]["last_name"] == 'A "B",\nC'


def test_changes_turn_the_old_version_into_the_new(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, None, 4.0)], "record_id long, x string, y double")
    new = spark.createDataFrame(
        [(1, None, None, "a", 1.0), (2, None, None, "B", 2.0), (4, None, None, None, 4.0), (5, None, None, None, None), (None, 9, 2, "l", 0.0), (None, 9, 3, "l", 0.0)],
        "record_id long, delivery_id long, line_no long, x string, y double",
    )
    want = [
        (2, None, None, "changed", ["x", "y"], "B", 2.0), (3, None, None, "removed", [], None, None), (5, None, None, "added", [], None, None),
        (None, 9, 2, "added", [], "l", 0.0), (None, 9, 3, "added", [], "l", 0.0),
    ]
    assert sorted(map(str, map(tuple, B.changes_between(old, new, ["x", "y"]).collect()))) == sorted(map(str, want))


def test_bucketed_records_are_not_shuffled_for_repeats(spark):
    rows = P.payroll(spark, data_dir("sf0.001"))
    stored = write_bucketed(rows, "payroll_by_record", "record_id", 4)
    plan = P.flagged_records(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "payroll_by_record" in plan
    outlying = lambda df: {(r.record_id, r.n_outlying) for r in df.collect() if r.n_outlying}
    assert outlying(P.flagged_records(stored)) == outlying(P.flagged_records(rows))


def test_corrections_rewrite_only_partitions_that_hold_them(spark, scratch_dir):
    rows = spark.createDataFrame([(i, f"{'ABCDEFGHIJ'[i % 10]} BOARD" + "S" * (i == 0)) for i in range(200)], "id long, label string")
    path = f"{scratch_dir}/stored"
    R.store_by_label(rows, "label", path, parts=16)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    corrections = spark.createDataFrame([("A BOARDS", "A BOARD", 1, "frequency"), ("B BOARD", "x", 20, "stem")], "original string, correctness string, count long, rule string")
    parts = R.correct_stored(spark, path, "label", corrections)
    assert len(parts) == 1 and all(f"label_part={parts[0]}/" in f for f in before ^ files())
    want = {tuple(r) for r in L.apply_corrections(rows, "label", corrections).collect()}
    assert {(r.id, r.label) for r in spark.read.parquet(path).collect()} == want
    assert R.correct_stored(spark, path, "label", corrections) == []


def test_equal_records_leave_before_their_columns_are_compared(spark):
    old = spark.range(4).selectExpr("id as record_id", "cast(id as string) as a", "double('NaN') as b")
    new = spark.range(1, 5).selectExpr("id as record_id", "null as delivery_id", "null as line_no", "if(id = 2, null, cast(id as string)) as a", "double('NaN') as b")
    changes = B.changes_between(old, new, ["a", "b"])
    assert sorted((r["record_id"], r["change"], r["changed_columns"]) for r in changes.collect()) == [(0, "removed", []), (2, "changed", ["a"]), (4, "added", [])]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "array(" in line]
