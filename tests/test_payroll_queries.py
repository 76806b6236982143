"""Payroll queries without reference SQL, checked against plain Python or exact counts."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from compare import data_dir
from tablescrub.plans import deliveries as D
from tablescrub.plans import payroll as P
from test_extract import LINES, reference_parse, reference_status


def _payroll_rows(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/payroll.parquet").collect()


def test_top_labels_are_the_most_frequent(spark):
    base = data_dir("sf0.001")
    rows = _payroll_rows(spark)
    counts = Counter(r["agency_name"] for r in rows if r["agency_name"] is not None)
    got = {r["label"]: r["approx_rows"] for r in P.approx_top_labels(spark, base).collect()}
    assert len(got) == min(20, len(counts))
    assert all(counts[label] == n for label, n in got.items())
    twentieth = sorted(counts.values(), reverse=True)[len(got) - 1]
    assert all(label in got for label, n in counts.items() if n > twentieth)


def test_approx_distinct_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = {r["column_name"]: r["distinct_values"] for r in P.column_profile(spark, base).collect()}
    for r in P.approx_column_profile(spark, base).collect():
        want = exact[r["column_name"]]
        assert (want == 0 and r["approx_distinct"] == 0) or abs(r["approx_distinct"] - want) <= 0.05 * want


def test_keyed_sample_bounds(spark):
    base = data_dir("sf0.01")
    ids = {r["record_id"] for r in spark.read.parquet(f"{base}/payroll.parquet").select("record_id").collect()}
    got = [r["record_id"] for r in P.keyed_sample_records(spark, base).collect()]
    n = len(ids)
    assert len(got) == len(set(got)) and set(got) <= ids
    assert abs(len(got) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_all_label_columns_equal_single_column_reports(spark):
    base = data_dir("sf0.001")
    together = P.all_label_columns_report(spark, base).collect()
    for column in P.LABEL_COLUMNS:
        alone = {tuple(r) for r in P.correction_map(spark, base, column).collect()}
        mine = {tuple(r)[1:] for r in together if r["column_name"] == column}
        assert mine == alone, column


def test_infer_types_like_a_reader(spark):
    rows = [(7, i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, line string")
    deliveries = spark.createDataFrame([(7, "raw_csv")], "delivery_id bigint, channel string")
    from tablescrub.sources import extract as X

    classified = X.classify(X.file_lines(lines, deliveries), P.VALUE_COLUMNS, D.INTEGER_FIELDS, P.MEASURES)
    structured = classified.where(~F.col("status").isin(X.SKIP, "unclosed_quote", "field_count"))
    got = {r["column_name"]: r["inferred_type"] for r in X.infer_types(structured, P.VALUE_COLUMNS).collect()}
    names = [h.lower().replace(" ", "_") for h in LINES[0].split(",")]
    values = {c: [] for c in names}
    for i, line in enumerate(LINES):
        status, _ = reference_status(line, LINES[0], i + 1)
        if status in ("skip", "unclosed_quote", "field_count"):
            continue
        for c, v in zip(names, reference_parse(line)):
            if v is not None:
                values[c].append(v)
    import re

    def kind(vs):
        if not vs:
            return "string"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31 for v in vs):
            return "int"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vs):
            return "bigint"
        if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v) for v in vs):
            return "double"
        return "string"

    assert got == {c: kind(values[c]) for c in names}


def test_delivery_row_check_counts(spark):
    base = data_dir("sf0.001")
    published = Counter(r["delivery_id"] for r in _payroll_rows(spark))
    accepted = Counter(r["delivery_id"] for r in D.extract_rows(spark, base).collect())
    for r in D.delivery_row_check(spark, base).collect():
        want = accepted[r["delivery_id"]] if r["channel"] == "raw_csv" else published[r["delivery_id"]]
        assert r["received_rows"] == want
        assert r["status"] == ("ok" if want == r["declared_rows"] else "mismatch")


def test_scores_follow_from_centres(spark):
    base = data_dir("sf0.001")
    scored = D.score_new_deliveries(spark, base).collect()
    assert scored and all(r["prediction"] is not None and r["distances"] >= 0 for r in scored)
    keys = [(r["delivery_id"], r["line_no"]) for r in scored]
    assert len(keys) == len(set(keys))


def test_feed_check_splits_a_hot_record(spark):
    import datetime as dt
    import random

    rng = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    uid = 0
    # Made-up feed: record 1 changes 600 times (spread over many partitions), in order
    # except for one late change; records 2 and 3 have a few changes each.
    for i in range(600):
        uid += 1
        rows.append((uid, 1, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=30)))
    rows[377] = (rows[377][0], 1, rows[377][2] - dt.timedelta(days=2), rows[377][3])
    for rec in (2, 3):
        for i in range(4):
            uid += 1
            rows.append((uid, rec, t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i if rec == 2 else 3 - i)))
    rows.append(rows[5])  # a repeated delivery
    rng.shuffle(rows)
    feed = spark.createDataFrame(rows, "update_id bigint, record_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz")
    got = {r["record_id"]: (r["changes"], r["copies"], r["tied"], r["out_of_order"]) for r in D.feed_check(feed, 16).collect()}
    uniq = {r[0]: r for r in rows}
    want = {}
    for rec in (1, 2, 3):
        ch = [r for r in uniq.values() if r[1] == rec]
        by_arrival = [r[0] for r in sorted(ch, key=lambda r: (r[3], r[0]))]
        by_change = [r[0] for r in sorted(ch, key=lambda r: (r[2], r[0]))]
        latest = max(r[2] for r in ch)
        want[rec] = (len(ch), sum(1 for r in rows if r[1] == rec), sum(1 for r in ch if r[2] == latest) >= 2,
                     by_arrival != by_change)
    assert got == want


def test_fixed_start_kmeans_matches_plain_lloyd(spark):
    import numpy as np

    base = data_dir("sf0.001")
    feats = P.feature_vectors(spark, base).collect()
    basis = {r["record_id"]: r["pay_basis"] for r in spark.read.parquet(f"{base}/payroll.parquet").collect()}
    ids = [r["record_id"] for r in feats]
    x = np.array([r["features"] for r in feats])
    groups = [P.PAY_BASIS_GROUPS.index(basis[i]) if basis[i] in P.PAY_BASIS_GROUPS else -1 for i in ids]
    centres = {g: x[[k for k, h in enumerate(groups) if h == g]].mean(axis=0)
               for g in range(4) if g in groups}
    labels = None
    for _ in range(100):
        keys = sorted(centres)
        d = np.stack([((x - centres[g]) ** 2).sum(axis=1) for g in keys], axis=1)
        new = np.array([keys[i] for i in d.argmin(axis=1)])
        if labels is not None and (new == labels).all():
            break
        labels = new
        for g in keys:
            if (labels == g).any():
                centres[g] = x[labels == g].mean(axis=0)
    dist = np.sqrt(((x - np.stack([centres[g] for g in labels])) ** 2).sum(axis=1))
    want = dict(zip(ids, zip(labels.tolist(), dist.tolist())))
    got = {r["record_id"]: (r["prediction"], r["distances"]) for r in P.kmeans_fixed_start(spark, base).collect()}
    assert set(got) == set(want)
    assert sum(1 for k in got if got[k][0] != want[k][0]) == 0
    assert max(abs(got[k][1] - want[k][1]) for k in got) < 1e-9


def test_outlier_report_follows_from_written_centres(spark, scratch_dir):
    import csv
    import glob

    import numpy as np

    from tablescrub.plans import reports as R

    base = data_dir("sf0.001")
    out_o, out_c = f"{scratch_dir}/outliers", f"{scratch_dir}/centres"
    R.outlier_report_job(spark, f"{base}/payroll.parquet", 4, out_o, out_c, columns=P.MEASURES)
    R.outlier_report_job(spark, f"{base}/payroll.parquet", 4, out_o, out_c, columns=P.MEASURES)  # rerun replaces

    def read(path):
        files = glob.glob(f"{path}/part-*.csv")
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            return list(csv.DictReader(fh))

    centres = [list(map(float, r["center_list"].split(","))) for r in sorted(read(out_c), key=lambda r: int(r["prediction"]))]
    assert 1 <= len(centres) <= 4 and centres == sorted(centres)
    assert all(0.0 <= v <= 1.0 for c in centres for v in c)
    feats = P.feature_vectors(spark, base).collect()
    x = np.array([r["features"] for r in feats])
    c = np.array(centres)
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    pred = d2.argmin(axis=1)
    dist = np.sqrt(d2[np.arange(len(x)), pred]).astype(np.float32).astype(float)
    want = set()
    for g in set(pred.tolist()):
        vals = np.sort(dist[pred == g])
        n = len(vals)
        q1, q3 = vals[math.ceil(0.25 * n) - 1], vals[math.ceil(0.75 * n) - 1]
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        for i in np.where(pred == g)[0]:
            if dist[i] < lo or dist[i] > hi:
                want.add(feats[i]["record_id"])
    got = {int(r["record_id"]) for r in read(out_o)}
    assert got == want


def test_misspelling_report_files(spark, scratch_dir):
    import csv
    import glob

    from tablescrub.plans import reports as R

    base = data_dir("sf0.001")
    dist, corr = f"{scratch_dir}/distribution", f"{scratch_dir}/corrections"
    for _ in range(2):  # a rerun replaces the reports
        R.misspelling_report_job(spark, f"{base}/payroll.parquet", "agency_name", 2, dist, corr)
    files = glob.glob(f"{dist}/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["value", "count"]
    total = sum(int(r[1]) for r in rows[1:])
    assert total == spark.read.parquet(f"{base}/payroll.parquet").count()
    values = [r[0] for r in rows[1:] if r[0] != ""]
    assert values == sorted(values)
    cfiles = glob.glob(f"{corr}/part-*.csv")
    assert len(cfiles) == 1
    with open(cfiles[0], newline="", encoding="utf-8") as fh:
        crows = list(csv.reader(fh))
    assert crows[0] == ["original", "correctness", "count", "rule"]
    assert len(crows) - 1 == P.misspelling_corrections(spark, base).count()


def test_reports_keep_edge_spaces(spark, scratch_dir):
    import glob

    from tablescrub.sources.tables import write_report

    # Made-up labels with edge spaces.
    df = spark.createDataFrame([(" DEPT A ", 1), ("DEPT A", 2)], "value string, count bigint")
    write_report(df, f"{scratch_dir}/r", order_by=["value"])
    text = open(glob.glob(f"{scratch_dir}/r/part-*.csv")[0], encoding="utf-8").read()
    assert " DEPT A " in text


def test_approx_outliers_differ_only_between_fences(spark):
    base = data_dir("sf0.01")
    exact_f = {r["column_name"]: (r["lower"], r["upper"]) for r in P.measure_fences(spark, base).collect()}
    approx_f = {r["column_name"]: (r["lower"], r["upper"]) for r in P.approx_measure_fences(spark, base).collect()}
    exact = {r["record_id"] for r in P.outliers_any(spark, base).collect()}
    approx = {r["record_id"] for r in P.approx_outliers(spark, base).collect()}
    rows = {r["record_id"]: r for r in P.records(spark, base, P.MEASURES).collect()}

    def between(v, a, b):
        return v is not None and not math.isnan(v) and min(a, b) <= v <= max(a, b)

    for rid in exact ^ approx:
        r = rows[rid]
        assert any(
            between(r[c], exact_f[c][0], approx_f[c][0]) or between(r[c], exact_f[c][1], approx_f[c][1])
            for c in P.MEASURES
        ), rid


def test_title_pairs_equal_all_pairs(spark):
    from bruteforce import similar_pairs_bruteforce

    base = data_dir("sf0.001")
    titles = spark.read.parquet(f"{base}/payroll.parquet").select(F.col("title_description").alias("value"))
    got = {tuple(r) for r in P.approx_similar_title_pairs(spark, base).collect()}
    want = {tuple(r) for r in similar_pairs_bruteforce(titles).collect()}
    assert got == want
