"""Command-line entry point, for ``spark-submit`` or ``python -m taxilens``.

    python -m taxilens all-reports --trips M1 M2 M3 --zones ZONES --out ROOT1 ROOT2
    python -m taxilens restart     --trips M1 M2 M3 --zones ZONES --out ROOT1 ROOT2
    python -m taxilens refresh     --files NEW1 [NEW2 ...] --zones ZONES --state STATE --out ROOT1 ROOT2
    python -m taxilens report NAME --trips M1 M2 M3 --zones ZONES --out FOLDER

``all-reports`` publishes the four reports to every root; ``restart`` finishes only
reports not completely published; ``refresh`` folds new monthly files into the
published reports; ``report`` writes a single report's CSV folder.  Each prints a
short summary; a failed write ends the job with an error.  ``--start`` and ``--end`` choose
another period than December 2021 to February 2022.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from taxilens.plans import publish
from taxilens.plans.reports import REPORTS_BY_NAME, period_order
from taxilens.session import build_session
from taxilens.sinks.csv import write_report_csv
from taxilens.sources.trips import scan_trips
from taxilens.sources.zones import load_zone_lookup


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taxilens", description="Publish taxi trip reports with Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("all-reports", "restart"):
        cmd = commands.add_parser(name)
        cmd.add_argument("--trips", nargs="+", required=True, help="monthly trip Parquet files or folders")
        cmd.add_argument("--zones", required=True, help="zone lookup, CSV with header or Parquet")
        cmd.add_argument("--out", nargs="+", required=True, help="destination roots")
    refresh = commands.add_parser("refresh")
    refresh.add_argument("--files", nargs="+", required=True, help="newly arrived monthly trip files, in arrival order")
    refresh.add_argument("--zones", required=True)
    refresh.add_argument("--state", required=True, help="folder for received trips, report rows and the ledger")
    refresh.add_argument("--out", nargs="+", required=True)
    single = commands.add_parser("report")
    single.add_argument("name", choices=sorted(REPORTS_BY_NAME))
    single.add_argument("--trips", nargs="+", required=True)
    single.add_argument("--zones", required=True)
    single.add_argument("--out", required=True, help="CSV folder to (over)write")
    for command in commands.choices.values():
        command.add_argument("--start", help="first pickup time of the period, e.g. 2022-04-01; default 2021-12-01")
        command.add_argument("--end", help="end of the period, exclusive; default 2022-03-01")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"taxilens-{args.command}")
    if args.command == "all-reports":
        publish.all_reports(spark, args.trips, args.zones, args.out, args.start, args.end).show(truncate=False)
    elif args.command == "restart":
        publish.all_reports_restart(spark, args.trips, args.zones, args.out, args.start, args.end).show(truncate=False)
    elif args.command == "refresh":
        publish.refresh_reports_for_new_months(spark, args.files, args.zones, args.state, args.out, args.start, args.end).show(truncate=False)
    else:
        report = REPORTS_BY_NAME[args.name]
        built = report.build(scan_trips(spark, args.trips), load_zone_lookup(spark, args.zones), args.start, args.end)
        write_report_csv(built, args.out, period_order(report), {report.period_column: report.header})
        print(f"{args.name} written to {args.out}")
    return 0


if __name__ == "__main__":
    status = main()
    SparkSession.getActiveSession().stop()
    sys.exit(status)
