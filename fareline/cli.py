"""Command line: run a report job and write its result.

    spark-submit --py-files fareline.zip fareline/cli.py reports  --tables DIR --output DIR
    spark-submit --py-files fareline.zip fareline/cli.py stage    --tables DIR --output DIR
    spark-submit --py-files fareline.zip fareline/cli.py validate --tables DIR --output DIR
    spark-submit --py-files fareline.zip fareline/cli.py report NAME --tables DIR --output DIR

(``python -m fareline.cli ...`` does the same on a local session.)

``--tables`` is a folder holding ``trips.parquet``, ``zones.parquet`` and the
other lookups. ``report NAME`` runs any batch job of ``fareline.plans.jobs``
and writes its result as headed CSV. The session is the one spark-submit
configures; set ``spark.checkpoint.dir`` to shared storage for the jobs that
checkpoint.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fareline.plans import jobs
from fareline.sources.sinks import write_report


def batch_jobs() -> dict:
    """Every public job of ``fareline.plans.jobs`` taking ``(spark, tables_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fareline")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("reports", "stage", "validate"):
        p = sub.add_parser(command)
        p.add_argument("--tables", required=True)
        p.add_argument("--output", required=True)
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(batch_jobs()))
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fareline-{args.command}").getOrCreate()
    if args.command == "reports":
        jobs.run_all_reports(spark, args.tables, output=args.output).show(truncate=False)
    elif args.command == "stage":
        jobs.stage_trip_inputs(spark, args.tables, target=args.output)
    elif args.command == "validate":
        jobs.validate_trips(spark, args.tables, output=args.output)
    elif args.name in jobs.STUDY_REPORTS:
        batch_jobs()[args.name](spark, args.tables, output=args.output)
    else:
        write_report(batch_jobs()[args.name](spark, args.tables), args.output)


if __name__ == "__main__":
    main()
