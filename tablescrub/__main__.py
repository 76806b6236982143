"""Command line: ``python -m tablescrub <job> ...``.

Jobs:

* ``misspelling INPUT COLUMN --distance 2 --distribution OUT --corrections OUT``
* ``choose-k INPUT OUT --rate 0.0005 --repeats 5 --max-k 10``
* ``outliers INPUT --k 4 --outliers OUT --centres OUT --model OUT``
* ``score INPUT --model MODEL --outliers OUT``

INPUT is a Parquet table or a CSV file with a header. Reports are single CSV files;
a rerun replaces them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tablescrub.plans import reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablescrub")
    sub = parser.add_subparsers(dest="job", required=True)

    m = sub.add_parser("misspelling", help="label distribution and correction map of one column")
    m.add_argument("input")
    m.add_argument("column")
    m.add_argument("--distance", type=int, default=2)
    m.add_argument("--distribution", required=True)
    m.add_argument("--corrections", required=True)

    c = sub.add_parser("choose-k", help="K-means cost and silhouette sweep on samples")
    c.add_argument("input")
    c.add_argument("out")
    c.add_argument("--rate", type=float, default=0.0005)
    c.add_argument("--repeats", type=int, default=5)
    c.add_argument("--max-k", type=int, default=10)
    c.add_argument("--id", default="record_id")

    o = sub.add_parser("outliers", help="records unusually far from or near their K-means centre")
    o.add_argument("input")
    o.add_argument("--k", type=int, default=4)
    o.add_argument("--seed", type=int, default=1)
    o.add_argument("--outliers", required=True)
    o.add_argument("--centres", required=True)
    o.add_argument("--id", default="record_id")
    o.add_argument("--model", help="where to save the model for later scoring")

    s = sub.add_parser("score", help="outliers of another file by a saved model")
    s.add_argument("input")
    s.add_argument("--model", required=True)
    s.add_argument("--outliers", required=True)
    s.add_argument("--id", default="record_id")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tablescrub").getOrCreate()
    if args.job == "misspelling":
        reports.misspelling_report_job(
            spark, args.input, args.column, args.distance, args.distribution, args.corrections
        )
    elif args.job == "choose-k":
        reports.choose_k_job(spark, args.input, args.out, args.rate, args.repeats, args.max_k, id_col=args.id)
    elif args.job == "score":
        reports.score_job(spark, args.input, args.model, args.outliers, id_col=args.id)
    else:
        reports.outlier_report_job(
            spark, args.input, args.k, args.outliers, args.centres, seed=args.seed, id_col=args.id, model_out=args.model
        )


if __name__ == "__main__":
    main()
