"""Table preparation: CSV round trip, name normalisation, row ids, measure selection."""

from __future__ import annotations

import pytest

from tablescrub.operators.fences import drop_outliers
from tablescrub.sources.tables import normalize_names, read_csv, select_measures, with_row_id


def test_csv_round_trip_with_spaced_headers(spark, scratch_dir):
    path = f"{scratch_dir}/payroll.csv"
    # Made-up payroll rows with the published header names.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Fiscal Year,Payroll Number,Agency Name,Base Salary,Regular Hours,Agency Start Date\n")
        fh.write("2016,17,DEPT A,52000.50,1825.00,09/12/2016\n")
        fh.write("2017,,DEPT B,61000.00,1820.25,01/02/2015\n")
    df = normalize_names(read_csv(spark, path))
    assert df.columns == ["Fiscal_Year", "Payroll_Number", "Agency_Name", "Base_Salary", "Regular_Hours", "Agency_Start_Date"]
    types = dict(df.dtypes)
    assert types["Fiscal_Year"] == "int" and types["Base_Salary"] == "double" and types["Agency_Start_Date"] == "string"
    with_ids = with_row_id(df)
    ids = [r["id"] for r in with_ids.collect()]
    assert len(set(ids)) == 2
    measures_df, measures = select_measures(with_ids, "id")
    assert measures == ["Base_Salary", "Regular_Hours"] and measures_df.columns == ["id", "Base_Salary", "Regular_Hours"]


def test_name_collisions_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_names(df)
    with pytest.raises(ValueError):
        with_row_id(spark.createDataFrame([(1,)], "ID int"))


def test_drop_outliers_keeps_the_rest(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)], "id bigint, x double")
    out = spark.createDataFrame([(3,), (7,), (7,)], "id bigint")
    assert sorted(r["id"] for r in drop_outliers(df, out, "id").collect()) == [0, 1, 2, 4, 5, 6, 8, 9]


def test_command_line_jobs_on_a_published_csv(spark, scratch_dir):
    """The three jobs on a made-up file with spaced headers, quoted commas and quotes, and no id column."""
    import csv
    import glob
    import os
    import random

    from tablescrub.__main__ import main

    rng = random.Random(1)
    names = ["Fiscal Year", "Agency Name", "Base Salary", "Regular Hours", "Pay Basis"]
    labels = ['DEPT OF "STREETS", NORTH', 'DEPT OF "STREET", NORTH', "PARKS"]
    rows = [[2020, labels[k % 7 % 3], round(rng.gauss(50_000, 900), 2) + 0.001, round(rng.gauss(1800, 30), 2) + 0.001, "per Annum"] for k in range(300)]
    rows[0][2] = 9_999_999.5
    path = os.path.join(scratch_dir, "payroll.csv")
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([names, *rows])

    def read(name):
        (part,) = glob.glob(os.path.join(scratch_dir, name, "part-*.csv"))
        with open(part, newline="") as f:
            return list(csv.DictReader(f))

    out = lambda name: os.path.join(scratch_dir, name)
    main(["misspelling", path, "Agency Name", "--distribution", out("counts"), "--corrections", out("map")])
    counts = {r["value"]: int(r["count"]) for r in read("counts")}
    assert counts == {label: sum(r[1] == label for r in rows) for label in labels}
    assert {r["original"] for r in read("map")} == set(labels[:2])
    main(["choose-k", path, out("sweep"), "--rate", "1", "--repeats", "1", "--max-k", "3"])
    assert [r["k"] for r in read("sweep")] == ["2", "3"]
    main(["outliers", path, "--k", "2", "--outliers", out("far"), "--centres", out("centres")])
    assert len(read("centres")) == 2 and all(set(r) == {"record_id", "prediction", "distances"} for r in read("far"))


def test_small_sides_are_broadcast(spark):
    """Corrections, group fences and quantile brackets do not shuffle the large side on their keys."""
    from pyspark.sql import functions as F

    from tablescrub.operators.fences import flag_outliers, iqr_fences
    from tablescrub.operators.labels import apply_corrections

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(1000).select((F.col("id") % 4).alias("g"), F.col("id").cast("double").alias("v"), F.expr("if(id >= 0, 'A', 'C')").alias("label"))
        cmap = spark.createDataFrame([("A", "B", "frequency")], "original string, correctness string, rule string")
        flagged = flag_outliers(df, ["v"], iqr_fences(df, ["v"], by=["g"]), by=["g"])
        for result in (apply_corrections(df, "label", cmap), flagged):
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert apply_corrections(df, "label", cmap).select("label").distinct().collect() == [("B",)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
