"""Raw file parsing against a plain character-by-character reference parser."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tablescrub.plans import deliveries as D
from tablescrub.plans.payroll import MEASURES, VALUE_COLUMNS
from tablescrub.sources import extract as X

HEADER = ",".join(["Fiscal Year", "Payroll Number", "Agency Name", "Last Name", "First Name", "Mid Init",
                   "Agency Start Date", "Work Location Borough", "Title Description",
                   "Leave Status as of June 30", "Base Salary", "Pay Basis", "Regular Hours",
                   "Regular Gross Paid", "OT Hours", "Total OT Paid", "Total Other Pay"])


def reference_parse(line: str):
    """Split on commas outside quotes; None when a quote is left open."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if quoted:
        return None
    fields.append("".join(cur))
    out = []
    for f in fields:
        if f == "":
            out.append(None)
        elif len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            out.append(f[1:-1].replace('""', '"'))
        else:
            out.append(f)
    return out


def reference_status(line, header, line_no):
    if line == "" or line_no == 1 or line == header:
        return "skip", None
    fields = reference_parse(line)
    if fields is None:
        return "unclosed_quote", None
    names = [h.lower().replace(" ", "_") for h in header.split(",")]
    if len(fields) != len(names):
        return "field_count", None
    rec = dict(zip(names, fields))
    for c, bits in (("fiscal_year", 31), ("payroll_number", 63)):
        v = rec.get(c)
        if v is not None and not (re.fullmatch(r"[+-]?[0-9]+", v) and -(2**bits) <= int(v) < 2**bits):
            return "bad_integer", None
    for c in MEASURES:
        v = rec.get(c)
        if v is not None and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
            return "bad_number", None
    return "accept", rec


# Made-up lines for the test, with the kinds of damage raw files carry.
LINES = [
    HEADER,
    '2024,253,DEPT A,DOE,JANE,O,03/25/2019,RIVERTON,CLERK,ACTIVE,67638.82,per Annum,424.51,16039.72,0.00,0.00,746.48',
    '2024,696,"DEPT OF ""STREETS"", NORTH ",ROE,RICH,,05/06/1983,EASTVALE,CLERK,ACTIVE,384.03,per Day,41.37,2294.05,0.00,0.00,2612.12',
    '',
    HEADER,
    '2024,1,DEPT B,"SMITH, JR",ANN,,01/01/2000,,CLERK,ACTIVE,N/A,per Hour,1.0,2.0,0.0,0.0,0.0',
    'FY2024,1,DEPT B,X,Y,,01/01/2000,,CLERK,ACTIVE,1.0,per Hour,1.0,2.0,0.0,0.0,0.0',
    '2024,1,DEPT B,X,Y,,01/01/2000,,CLERK,ACTIVE,$1.0,per Hour,1.0,2.0,0.0,0.0,0.0',
    '2024,1,"DEPT B,X,Y,,01/01/2000,,CLERK,ACTIVE,1.0,per Hour,1.0,2.0,0.0,0.0,0.0',
    '2024,1,DEPT B,X,Y,,01/01/2000,,CLERK,ACTIVE,1.0,per Hour,1.0,2.0,0.0,0.0',
    '2024,1,DEPT B,X,Y,,01/01/2000,,CLERK,ACTIVE,1.0,per Hour,1.0,2.0,0.0,0.0,0.0,9',
    '2024,99999999999,DEPT C,X,Y,,01/01/2000,,CLERK,ACTIVE,-1.5,per Hour,+1,2.0,0.0,0.0,0.0',
    '99999999999,1,DEPT C,X,Y,,01/01/2000,,CLERK,ACTIVE,1.5,per Hour,1,2.0,0.0,0.0,0.0',
    '2024,696,DEPT A,DOE,JANE,O,03/25/2019,RIVERTON,CLERK,ACTIVE,67638.82,per Annum,424.51,16039.72,0.00,0.00,746.48',
]


def test_parser_matches_reference(spark):
    rows = [(7, i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, line string")
    deliveries = spark.createDataFrame([(7, "raw_csv")], "delivery_id bigint, channel string")
    classified = X.classify(X.file_lines(lines, deliveries), VALUE_COLUMNS, D.INTEGER_FIELDS, MEASURES)
    got = {r["line_no"]: r for r in classified.collect()}
    typed = {r["line_no"]: r for r in D.accepted_rows(classified).collect()}
    for i, line in enumerate(LINES):
        status, rec = reference_status(line, LINES[0], i + 1)
        assert got[i + 1]["status"] == status, (i + 1, line, got[i + 1]["status"])
        if status == "accept":
            row = typed[i + 1]
            for c in VALUE_COLUMNS:
                want = rec[c]
                if want is not None and D.FIELD_TYPES[c] == "double":
                    want = float(want)
                elif want is not None and D.FIELD_TYPES[c] in ("int", "bigint"):
                    want = int(want)
                assert row[c] == want, (c, row[c], want)


def test_reordered_header(spark):
    names = HEADER.split(",")
    order = list(reversed(range(len(names))))
    header = ",".join(names[i] for i in order)
    values = '2024,253,DEPT A,DOE,JANE,O,03/25/2019,RIVERTON,CLERK,ACTIVE,67638.82,per Annum,424.51,16039.72,0.00,0.00,746.48'.split(",")
    line = ",".join(values[i] for i in order)
    lines = spark.createDataFrame([(1, 1, header), (1, 2, line)], "delivery_id bigint, line_no bigint, line string")
    deliveries = spark.createDataFrame([(1, "raw_csv")], "delivery_id bigint, channel string")
    classified = X.classify(X.file_lines(lines, deliveries), VALUE_COLUMNS, D.INTEGER_FIELDS, MEASURES)
    row = D.accepted_rows(classified).first()
    assert row["agency_name"] == "DEPT A" and row["base_salary"] == 67638.82 and row["fiscal_year"] == 2024


def test_real_extract_matches_reference_parser(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    deliveries = spark.read.parquet(f"{sf001}/deliveries.parquet")
    raw = {r["delivery_id"] for r in deliveries.where("channel = 'raw_csv'").collect()}
    by_file = {}
    for r in lines.collect():
        if r["delivery_id"] in raw:
            by_file.setdefault(r["delivery_id"], []).append((r["line_no"], r["line"]))
    expected = {}
    for d, rows in by_file.items():
        header = dict(rows)[1]
        for no, line in rows:
            expected[(d, no)] = reference_status(line, header, no)[0]
    got = {(r["delivery_id"], r["line_no"]): r["status"] for r in D.classified_lines(spark, sf001).collect()}
    assert got == expected


def test_odd_fields(spark):
    """Made-up lines: a very long field, a trailing carriage return, quoted empty fields, a file without a header."""
    names = HEADER.split(",")

    def line(**fields):
        return ",".join(fields.get(n.lower().replace(" ", "_"), "") for n in names)

    rows = [
        (1, 1, HEADER), (1, 2, line(title_description="x" * 100_000, fiscal_year="2020")), (1, 3, line(fiscal_year="2020\r")), (1, 4, line(base_salary="1.5\r")),
        (1, 5, line(agency_name='""', base_salary='""', fiscal_year='""')), (1, 6, line(base_salary=".5")), (1, 7, line(title_description='"' + 'a,""' * 50_000 + '"')), (2, 2, line(fiscal_year="2020")),
    ]
    lines = spark.createDataFrame(rows, "delivery_id long, line_no long, line string")
    deliveries = spark.createDataFrame([(1, "raw_csv"), (2, "raw_csv")], "delivery_id long, channel string")
    found = X.classify(X.file_lines(lines, deliveries), VALUE_COLUMNS, D.INTEGER_FIELDS, MEASURES)
    got = {(r.delivery_id, r.line_no): r for r in found.collect()}
    assert {k: r.status for k, r in got.items()} == {
        (1, 1): "skip", (1, 2): "accept", (1, 3): "bad_integer", (1, 4): "bad_number", (1, 5): "accept", (1, 6): "bad_number", (1, 7): "accept", (2, 2): "field_count",
    }
    assert len(got[1, 2].title_description) == 100_000 and len(got[1, 7].title_description) == 150_000
    assert got[1, 5].agency_name is None and got[1, 5].base_salary is None
    inferred = {r.column_name: r.inferred_type for r in X.infer_types(found.where("line_no = 6"), ["base_salary"]).collect()}
    assert inferred == {"base_salary": "string"}


def test_lines_of_one_file_are_parsed_by_many_tasks(spark):
    """A made-up file of a thousand lines, read by one task."""
    lines = spark.range(1, 1001, numPartitions=1).selectExpr("1L as delivery_id", "id as line_no", "if(id = 1, 'Fiscal Year', '2020') as line")
    files = spark.createDataFrame([(1, "raw_csv")], "delivery_id long, channel string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put so few lines together again
    try:
        tasks = X.classify(X.file_lines(lines, files), ["fiscal_year", "pay"], {"fiscal_year": "int"}, ["pay"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(t["count"] for t in tasks) == 1000 and len(tasks) > 1
