"""Command line: run a job over a source folder, or the whole warehouse build.

    python -m tillroll report monthly_revenue --source /data/shop --output /reports/monthly_revenue
    python -m tillroll warehouse --source /data/shop --store /warehouse --exports /exports \
        --loaded-at 2024-03-10T06:00:00

``report`` writes the job's result as Parquet to a new folder (it refuses an
existing one). ``warehouse`` stages strictly, builds and validates every layer,
publishes them together and exports the marts; it prints the published tables.
The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings
apply) with the recommended runtime settings on top.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll import jobs, session
from tillroll.plans.warehouse import warehouse_build
from tillroll.sources.layers import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run one job and write its result as Parquet")
    report.add_argument("job", help="job name, e.g. monthly_revenue")
    report.add_argument("--source", required=True, help="folder holding the source tables")
    report.add_argument("--output", required=True, help="new folder for the result")
    build = sub.add_parser("warehouse", help="build, validate, publish and export every layer")
    build.add_argument("--source", required=True, help="folder holding invoice_rows.parquet")
    build.add_argument("--store", required=True, help="root of the published layers")
    build.add_argument("--exports", required=True, help="root of the Parquet exports")
    build.add_argument("--loaded-at", required=True, type=dt.datetime.fromisoformat, help="load time of the run")
    build.add_argument("--lenient", action="store_true", help="drop untypable values instead of stopping")
    args = parser.parse_args(argv)

    spark = session.configure(SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate())
    if args.command == "report":
        job = getattr(jobs, args.job, None)
        result = job(spark, args.source) if callable(job) and not args.job.startswith("_") else None
        if not isinstance(result, DataFrame):
            parser.error(f"unknown job {args.job}")
        result.write.mode("errorifexists").parquet(args.output)
    else:
        published = warehouse_build(
            jobs.invoice_rows(spark, args.source),
            TableStore(spark, args.store),
            TableStore(spark, args.exports),
            args.loaded_at,
            strict=not args.lenient,
        )
        published.show(truncate=False)


if __name__ == "__main__":
    main()
