"""Publishing the four reports: all at once, after a stop, or month by month.

Publishing protocol.  Every destination root holds, per report, the CSV folder
``<root>/<report>`` and a small status table ``<root>/_status/<report>``.  Before a
report is written its status is set to ``writing``; only after every part file is
committed is it set to ``complete`` with the row count.  A run that stops part way
therefore never leaves a report marked complete, and a rerun can tell finished
reports from missing or partial ones.

Shared input.  The trip files are scanned once: the period's trips are reduced to
the nine columns the reports read plus two row flags (NaN anywhere, empty text
anywhere) and written as a staging table in the shared working folder.  All four
reports read that narrow table, so no report re-reads the twenty-column files.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from taxilens.operators.cleaning import REPORT_INPUT_COLUMNS, narrow_for_reports
from taxilens.functions.columns import padded_month_key
from taxilens.plans.reports import REPORTS, REPORTS_BY_NAME, Report, period_order
from taxilens.session import remove_own_folder, work_folder
from taxilens.sinks.csv import deliver_report, read_report_csv, write_report_csv
from taxilens.sources.trips import scan_trips, typed_trips
from taxilens.sources.zones import load_zone_lookup

STATUS_SCHEMA = "report string, state string, row_count bigint, run_id string"
RESULT_SCHEMA = "report string, row_count bigint"


# ------------------------------------------------------------ status markers


def _status_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_status/{name}"


def report_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _set_status(spark: SparkSession, root: str, name: str, state: str, rows: int | None, run_id: str) -> None:
    # One row of literals: rows given from Python would start a Python worker for each mark.
    status = spark.range(0, 1, numPartitions=1).select(
        F.lit(name).alias("report"), F.lit(state).alias("state"),
        F.lit(rows).cast("bigint").alias("row_count"), F.lit(run_id).alias("run_id"),
    )
    status.write.mode("overwrite").json(_status_path(root, name))


def input_id(trip_paths: list[str], zones_path: str, start=None, end=None) -> str:
    """Identifies what a report was made from: the paths and the period."""
    return hashlib.sha256(repr((sorted(trip_paths), zones_path, str(start), str(end))).encode()).hexdigest()


def published_rows(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> int | None:
    """Row count of a report completely published at ``root`` (from the given input, if named), else None."""
    try:
        rows = spark.read.schema(STATUS_SCHEMA).json(_status_path(root, name)).collect()
    except AnalysisException:
        return None
    if len(rows) != 1 or rows[0]["state"] != "complete" or run_id not in (None, rows[0]["run_id"]):
        return None
    return rows[0]["row_count"]


def complete_everywhere(spark: SparkSession, roots: list[str], name: str, run_id: str | None = None) -> int | None:
    """Row count when the report is complete at every destination, else None."""
    counts = {published_rows(spark, root, name, run_id) for root in roots}
    if len(counts) == 1 and None not in counts:
        return counts.pop()
    return None


# ------------------------------------------------------------ publishing


def publish_report(report: Report, built: DataFrame, roots: list[str], run_id: str) -> int:
    """Write one report, already marked ``writing``, to every destination and mark it ``complete``; returns its rows."""
    rows = deliver_report(
        built,
        [report_path(root, report.name) for root in roots],
        period_order(report),
        {report.period_column: report.header},
    )
    for root in roots:
        _set_status(built.sparkSession, root, report.name, "complete", rows, run_id)
    return rows


def _stage_trips(spark: SparkSession, trip_paths: list[str], start=None, end=None) -> tuple[DataFrame, str]:
    """Scan the trip files once into the narrow staging table; returns it and its folder."""
    staged_path = work_folder(spark, "staging", "report_input", unique=True)
    narrow_for_reports(scan_trips(spark, trip_paths), start, end).write.mode("overwrite").parquet(staged_path)
    return spark.read.parquet(staged_path), staged_path


def publish_reports(
    spark: SparkSession,
    trip_paths: list[str],
    zones_path: str,
    roots: list[str],
    only_missing: bool = False,
    start=None,
    end=None,
) -> DataFrame:
    """Compute and publish the four reports to every destination root.

    With ``only_missing``, a report already complete at every destination is kept as
    it is and only missing or partially written reports are recomputed.  Returns one
    row per report with its row count.  A failed write raises.
    """
    counts: dict[str, int] = {}
    todo = []
    run_id = input_id(trip_paths, zones_path, start, end)
    for report in REPORTS:
        done = complete_everywhere(spark, roots, report.name, run_id) if only_missing else None
        if done is None:
            todo.append(report)
        else:
            counts[report.name] = done
    if todo:
        # A stop from here on must not leave an earlier run's mark behind.
        for report in todo:
            for root in roots:
                _set_status(spark, root, report.name, "writing", None, run_id)
        staged, staged_path = _stage_trips(spark, trip_paths, start, end)
        zones = load_zone_lookup(spark, zones_path)
        try:
            # The reports are independent reads of the staged table: submitting them
            # from separate threads lets Spark run their jobs side by side.
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                futures = {
                    report.name: pool.submit(publish_report, report, report.build(staged, zones, start, end), roots, run_id)
                    for report in todo
                }
                for name, future in futures.items():
                    counts[name] = future.result()
        finally:
            remove_own_folder(spark, staged_path)
    rows = [(r.name, counts[r.name]) for r in REPORTS]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def all_reports(spark: SparkSession, trip_paths: list[str], zones_path: str, roots: list[str], start=None, end=None) -> DataFrame:
    """Load the trip files once and publish all four reports to every root."""
    return publish_reports(spark, trip_paths, zones_path, roots, only_missing=False, start=start, end=end)


def all_reports_restart(spark: SparkSession, trip_paths: list[str], zones_path: str, roots: list[str], start=None, end=None) -> DataFrame:
    """Rerun after a stop: republish only reports not completely published everywhere."""
    return publish_reports(spark, trip_paths, zones_path, roots, only_missing=True, start=start, end=end)


def import_trip_files(spark: SparkSession, trip_paths: list[str], zones_path: str, roots: list[str], start=None, end=None) -> DataFrame:
    """The trips of monthly files as they are delivered, after publishing all four reports from them.

    Files may differ in column order, in the case of column names and in number types, and may
    use the public files' column names.  A missing column fails the import before anything is
    published, naming the column and the file.
    """
    trips = scan_trips(spark, trip_paths)
    all_reports(spark, trip_paths, zones_path, roots, start, end)
    return trips


def published_periods(spark: SparkSession, root: str) -> DataFrame:
    """``report, row_count, first_period, last_period`` of the four reports published at ``root``.

    Periods are the reports' own labels, ordered by date; an empty report has none.
    """
    parts = []
    for report in REPORTS:
        period = F.struct(*period_order(report), F.col(report.period_column).alias("label"))
        parts.append(
            read_published(spark, root, report.name).agg(
                F.lit(report.name).alias("report"), F.count(F.lit(1)).alias("row_count"),
                F.min(period)["label"].alias("first_period"), F.max(period)["label"].alias("last_period"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published report read back with its declared schema."""
    return read_report_csv(spark, report_path(root, name), REPORTS_BY_NAME[name].schema)


# ------------------------------------------------------------ month-by-month refresh


def _file_id(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1].replace("=", "_")


def _period_month(report: Report) -> F.Column:
    """Zero-padded month ``yyyy-MM`` of a report row, from its period label."""
    label = F.col(report.period_column)
    if report.period_column == "month":
        parts = F.split(label, "-")
        return F.concat_ws("-", F.get(parts, 0), F.lpad(F.get(parts, 1), 2, "0"))
    return F.substring(label, 1, 7)


def processed_files(spark: SparkSession, state_root: str) -> set[str]:
    try:
        return {r["file_id"] for r in spark.read.parquet(f"{state_root}/ledger").select("file_id").collect()}
    except AnalysisException:
        return set()


def refresh_reports(
    spark: SparkSession,
    file_path: str,
    zones_path: str,
    state_root: str,
    roots: list[str],
    start=None,
    end=None,
) -> bool:
    """Fold one newly arrived monthly trip file into the published reports.

    ``state_root`` keeps the received trips (narrow rows partitioned by pickup month
    and file), each report's rows partitioned by month, and a ledger of processed
    files.  Only the months the new file touches are recomputed, from all received
    rows of those months, and only those report partitions are replaced.  Every
    write is idempotent (a file's rows replace that file's partitions), so a run
    stopped at any point can simply be repeated; the ledger entry is written last.
    Returns False when the file was already processed.
    """
    file_id = _file_id(file_path)
    if file_id in processed_files(spark, state_root):
        return False

    trips_store = f"{state_root}/trips"
    rows = narrow_for_reports(typed_trips(spark.read.parquet(file_path), file_path), "0001-01-01 00:00:00", "9999-12-31 23:59:59")
    rows = rows.withColumn("pickup_month", padded_month_key("tpep_pickup_datetime")).withColumn("file_id", F.lit(file_id))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_month", "file_id")
        .parquet(trips_store)
    )
    touched = [r["pickup_month"] for r in spark.read.schema(rows.schema).parquet(trips_store).where(F.col("file_id") == file_id).select("pickup_month").distinct().collect()]

    received = spark.read.schema(rows.schema).parquet(trips_store).where(F.col("pickup_month").isin(touched))
    received = received.select(*REPORT_INPUT_COLUMNS, "row_has_nan", "row_has_blank")
    zones = load_zone_lookup(spark, zones_path)
    run_id = uuid.uuid4().hex
    for report in REPORTS:
        store = f"{state_root}/reports/{report.name}"
        built = report.build(received, zones, start, end).withColumn("pickup_month", _period_month(report))
        (
            built.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pickup_month")
            .parquet(store)
        )
        current = spark.read.schema(built.schema).parquet(store).drop("pickup_month")
        row_count = current.count()
        for root in roots:
            _set_status(spark, root, report.name, "writing", None, run_id)
            write_report_csv(current, report_path(root, report.name), period_order(report), {report.period_column: report.header})
            _set_status(spark, root, report.name, "complete", row_count, run_id)

    ledger = spark.createDataFrame([(file_id, file_path)], "file_id string, path string")
    ledger.write.mode("append").parquet(f"{state_root}/ledger")
    return True


def refresh_reports_for_new_months(
    spark: SparkSession, file_paths: list[str], zones_path: str, state_root: str, roots: list[str], start=None, end=None
) -> DataFrame:
    """Fold each file in turn (already processed files are skipped); returns the monthly report."""
    for path in file_paths:
        refresh_reports(spark, path, zones_path, state_root, roots, start, end)
    schema = REPORTS_BY_NAME["monthly_tip_report"].schema
    monthly = spark.read.schema(schema).parquet(f"{state_root}/reports/monthly_tip_report")
    return monthly.orderBy(*period_order(REPORTS_BY_NAME["monthly_tip_report"])).select("month", "tip_percentage", "trips_number")
