"""Command line: run a job with ``spark-submit`` or ``python -m jobsift``.

    python -m jobsift refresh   --data-dir /data/postings --database job_market
    python -m jobsift csv       --data-dir /data/landing  --database job_market [--files]
    python -m jobsift publish   --database job_market      (JDBC settings from JOBSIFT_JDBC_*)
    python -m jobsift stream-current --topic-dir /data/topic --target /data/current \\
        --checkpoint /data/checkpoints/current

The Spark session comes from the environment (master, checkpoint folder,
warehouse); partition sizes are set from the input's size unless --no-tune is
given (see ``jobsift.tuning``).  Each command prints the rows it returns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from jobsift.plans import exports, landing, reports
from jobsift.session import DEFAULT_DATABASE
from jobsift.sources.jdbc import JdbcTarget
from jobsift.sources.tables import read_postings
from jobsift.streaming import events as stream_events
from jobsift.streaming import landing as stream_landing
from jobsift.tuning import tune_for_input


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobsift", description=__doc__.split("\n\n")[0])
    parser.add_argument(
        "--no-tune",
        action="store_true",
        help="keep the session's partition settings instead of sizing them to the input",
    )
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="build and save the seven reports from Parquet inputs")
    refresh.add_argument("--data-dir", required=True)
    refresh.add_argument("--database", default=DEFAULT_DATABASE)
    refresh.add_argument("--reports", nargs="*", choices=reports.REPORT_TABLES)
    refresh.add_argument("--parallel-jobs", type=int, default=4, help="report writes submitted at the same time")

    csv = sub.add_parser("csv", help="build and save the seven reports from landed CSV files or lines")
    csv.add_argument("--data-dir", required=True)
    csv.add_argument("--database", default=DEFAULT_DATABASE)
    csv.add_argument(
        "--files", action="store_true", help="data-dir holds the landed CSV files themselves, not a lines table"
    )

    tables = sub.add_parser("csv-tables", help="build and save the seven reports from headered CSV of any size")
    tables.add_argument("--main", required=True, help="main input: a CSV file or a folder of them")
    tables.add_argument("--second", required=True, help="second input, likewise")
    tables.add_argument("--database", default=DEFAULT_DATABASE)

    publish = sub.add_parser("publish", help="copy the seven report tables to a database over JDBC")
    publish.add_argument("--database", default=DEFAULT_DATABASE)
    publish.add_argument("--url", help="JDBC URL (default: JOBSIFT_JDBC_URL)")
    publish.add_argument("--driver", help="JDBC driver class (default: JOBSIFT_JDBC_DRIVER or MySQL)")

    current = sub.add_parser("stream-current", help="keep the current posting table from the change topic")
    current.add_argument("--topic-dir", required=True)
    current.add_argument("--target", required=True)
    current.add_argument("--checkpoint", required=True)
    current.add_argument("--files-per-trigger", type=int, help="files per micro-batch (default: all available)")

    landed = sub.add_parser("stream-landed", help="load landed posting files as they arrive")
    landed.add_argument("--landing-dir", required=True)
    landed.add_argument("--target", required=True)
    landed.add_argument("--quarantine", required=True)
    landed.add_argument("--checkpoint", required=True)
    landed.add_argument(
        "--files", action="store_true", help="landing-dir receives the CSV files themselves, not line tables"
    )
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"jobsift-{args.command}").getOrCreate()
    source = getattr(args, "data_dir", None) or getattr(args, "main", None) or getattr(args, "topic_dir", None) or getattr(args, "landing_dir", None)
    if source and not args.no_tune:
        tune_for_input(spark, source)
    if args.command == "refresh":
        result = reports.build_reports(
            read_postings(spark, args.data_dir, "all"),
            read_postings(spark, args.data_dir, "demo"),
            args.database,
            args.reports,
            args.parallel_jobs,
        )
    elif args.command == "csv-tables":
        result = reports.build_reports_from_csv(spark, args.main, args.second, args.database)
    elif args.command == "csv" and args.files:
        result = landing.run_refresh_reports_from_files(spark, args.data_dir, args.database)
    elif args.command == "csv":
        result = landing.run_refresh_reports_from_csv(spark, args.data_dir, args.database)
    elif args.command == "publish":
        target = JdbcTarget.from_env(url=args.url, driver=args.driver)
        result = exports.publish_all_reports(spark, target, args.database)
    elif args.command == "stream-current":
        result = stream_events.stream_current_postings(
            spark, args.topic_dir, args.target, args.checkpoint, args.files_per_trigger
        ).groupBy().count()
    else:
        load = stream_landing.stream_load_csv_files if args.files else stream_landing.stream_load_landed_files
        result = load(spark, args.landing_dir, args.target, args.quarantine, args.checkpoint).groupBy("input").count()
    result.show(truncate=False)


if __name__ == "__main__":
    main()
