"""Other periods, stopped runs, empty results, folder tables, public file names and awkward text."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from taxilens import jobs
from taxilens.plans import monthly, publish, quality
from taxilens.sinks.csv import read_report_csv, write_report_csv
from taxilens.sources import lines as text_lines
from taxilens.sources.trips import scan_trips


@pytest.fixture()
def spring(spark, root, scratch):
    """The trips of the small tables, moved to April to June 2022."""
    trips = spark.read.parquet(f"{root}/sf0.001/trip_records.parquet")
    later = [F.expr(f"{c} + INTERVAL 120 DAYS").alias(c) if c.endswith("datetime") else F.col(c) for c in trips.columns]
    trips.select(*later).write.parquet(f"{scratch}/spring")
    return f"{scratch}/spring"


def test_another_period_is_published_refreshed_and_restarted(spark, root, scratch, spring):
    zones = f"{root}/sf0.001/taxi_zones.parquet"
    period = {"start": "2022-04-01", "end": "2022-07-01"}
    counts = {r[0]: r[1] for r in publish.all_reports(spark, [spring], zones, [f"{scratch}/out"], **period).collect()}
    assert min(counts.values()) >= 3
    months = publish.refresh_reports_for_new_months(spark, [spring], zones, f"{scratch}/state", [f"{scratch}/new"], **period)
    assert months.count() == counts["monthly_tip_report"]
    # Another input at the same place: nothing of the first run counts as finished.
    usual = publish.all_reports_restart(spark, [f"{root}/sf0.001/trip_records.parquet"], zones, [f"{scratch}/out"]).collect()
    assert {r[0]: r[1] for r in usual}["monthly_tip_report"] == 3
    # A file without trips of the period gives empty reports, not an error.
    none = publish.refresh_reports_for_new_months(spark, [spring], zones, f"{scratch}/other", [f"{scratch}/none"])
    assert none.count() == 0


def test_no_bad_rows_and_no_lines(spark, root, scratch):
    trips = scan_trips(spark, f"{root}/sf0.001/trip_records.parquet")
    assert quality.quarantine_trips(trips.limit(0), f"{scratch}/q").count() == 0
    lines = spark.createDataFrame([], "line_id bigint, source_file string, line string")
    assert text_lines.ingest_trip_lines(lines, f"{scratch}/l").count() == 0


def test_stray_line_breaks_are_rejected(spark, root):
    good = spark.read.parquet(f"{root}/sf0.001/trip_lines.parquet")
    good = text_lines.classify_trip_lines(good).where("outcome = 'valid' AND line NOT LIKE '%\r'").select("line").first()[0]
    fields = good.split(",")
    timed = ",".join([fields[0], fields[1] + "\n", *fields[2:]])
    texts = [good, good + "\r", good + "\r\r", good + "\n", timed, "\n"]
    rows = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id bigint, source_file string, line string")
    found = [r[0] for r in text_lines.classify_trip_lines(rows).orderBy("line_id").select("outcome").collect()]
    assert found[:2] == ["valid", "valid"]
    assert "valid" not in found[2:] and found[4] == "bad_timestamp" and found[5] == "field_count"


def test_awkward_labels_survive_csv(spark, scratch):
    labels = ['a "q", b', "back\\slash", "two\nlines", " spaced ", 'ends in "', "é, ü"]
    report = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "n int, label string")
    write_report_csv(report, f"{scratch}/csv", ["n"])
    assert [r[1] for r in read_report_csv(spark, f"{scratch}/csv", report.schema).orderBy("n").collect()] == labels
    with open(glob.glob(f"{scratch}/csv/part-*")[0], encoding="utf-8", newline="") as file:
        assert [row[1] for row in csv.reader(file)][1:] == labels


def test_public_column_names(spark, root, scratch):
    trips = spark.read.parquet(f"{root}/sf0.001/trip_records.parquet").drop("source_file")
    public = {"vendor_id": "VendorID", "ratecode_id": "RatecodeID", "pu_location_id": "PULocationID", "do_location_id": "DOLocationID"}
    trips.withColumnsRenamed(public).write.parquet(f"{scratch}/yellow_2022.parquet")
    read = scan_trips(spark, f"{scratch}/yellow_2022.parquet")
    assert {r[0] for r in read.select("source_file").distinct().collect()} == {"yellow_2022"}
    assert monthly.monthly_tip_report(read).count() == 3


def test_streams_read_tables_of_several_files(spark, root, scratch):
    spark.read.parquet(f"{root}/sf0.001/trip_records.parquet").repartition(3).write.parquet(f"{scratch}/trip_records.parquet")
    got = {tuple(r) for r in jobs.stream_hourly_zone_counts(spark, scratch).collect()}
    assert got == {tuple(r) for r in jobs.hourly_zone_counts(spark, scratch).collect()}


def test_sample_does_not_depend_on_splits(spark, root):
    path, found = f"{root}/sf0.01/trip_records.parquet", []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append([r[2] for r in monthly.sampled_monthly_tip_report(scan_trips(spark, path, row_ids=True)).collect()])
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1]
