"""Command line: run a stored-table job with ``spark-submit -m meterframe`` or ``python -m meterframe``.

    python -m meterframe clean RAW_PARQUET CLEAN_DIR
    python -m meterframe report NAME CLEAN_DIR OUT_DIR
    python -m meterframe trend CLEAN_DIR CSV_DIR

The session comes from the submitting environment (master, memory, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from meterframe.plans import ingest, reports, trend

REPORT_JOBS = {
    "daily_overview": reports.daily_overview_job,
    "hourly_profile": reports.hourly_profile_job,
    "calendar_heat_map": reports.calendar_heat_map_job,
    "variability": reports.variability_job,
    "zone_share": reports.zone_share_job,
    "weekday": reports.weekday_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterframe", description="Meter reading jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean", help="clean raw readings into the clean table")
    c.add_argument("raw")
    c.add_argument("clean")
    r = sub.add_parser("report", help="build one report table from the clean table")
    r.add_argument("name", choices=sorted(REPORT_JOBS))
    r.add_argument("clean")
    r.add_argument("out")
    t = sub.add_parser("trend", help="fit the daily trend model and export test-day predictions")
    t.add_argument("clean")
    t.add_argument("csv")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"meterframe-{args.command}").getOrCreate()
    if args.command == "clean":
        print(json.dumps(ingest.clean_readings_job(spark, args.raw, args.clean)))
    elif args.command == "report":
        REPORT_JOBS[args.name](spark, args.clean, args.out)
    else:
        _, scores, _ = trend.daily_trend_job(spark, args.clean, args.csv)
        print(json.dumps({k: v for k, v in scores.items()}))


if __name__ == "__main__":
    main()
