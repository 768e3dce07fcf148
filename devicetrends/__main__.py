"""Command line: run the daily report, or any job by name.

    python -m devicetrends report <totals path> <output folder> [--as-of 2025-09-01T12:00:00] [--months 9]
    python -m devicetrends job <name> <data folder> <output folder> [--as-of ...] [--months ...]

The window ends at ``--as-of`` (UTC): by default a report's at the time of the
run, and a job's at the fixed time of the default configuration.

``report`` reads the totals (Parquet or CSV), writes the matrix, badge
documents and chart tables under the output folder and prints the badge
summary. ``job`` runs one job of ``devicetrends.jobs`` and writes its result
as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from devicetrends import jobs
from devicetrends.config import DEFAULT_CONFIG
from devicetrends.plans.daily import daily_report, totals_until
from devicetrends.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="devicetrends")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run the daily report")
    report.add_argument("totals")
    report.add_argument("output")
    report.add_argument("--master", default=None)
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("output")
    job.add_argument("--master", default=None)
    for command, default in ((report, "now"), (job, "a fixed date")):
        command.add_argument("--as-of", type=dt.datetime.fromisoformat, help=f"end of the trailing window, UTC (default: {default})")
        command.add_argument("--months", type=int, default=DEFAULT_CONFIG.months)
    args = parser.parse_args(argv)

    # Without --master the session takes the master and shuffle settings of the
    # launcher (spark-submit, or local mode for a plain Python start).
    spark = build_session(args.master, shuffle_partitions=None)
    if args.command == "report":
        as_of = args.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        config = DEFAULT_CONFIG.with_(as_of=as_of, months=args.months)
        summary = daily_report(totals_until(spark, args.totals, config), args.output, config)
        rows = summary.orderBy("position").collect()
        if not rows:
            print(f"no check-ins between {config.cutoff:%Y-%m-%d %H:%M} and {config.as_of:%Y-%m-%d %H:%M}")
        for row in rows:
            print(f"{row['name']}: {row['users_formatted']} users -> {row['file']}")
    else:
        if args.as_of:
            spark.conf.set(jobs.AS_OF_CONF, args.as_of.isoformat())
        spark.conf.set(jobs.MONTHS_CONF, str(args.months))
        result = getattr(jobs, args.name)(spark, args.data_dir)
        result.write.mode("overwrite").parquet(os.path.join(args.output, args.name))


if __name__ == "__main__":
    main()
