"""Publishing: CSV folders with one ordered part file, two destinations, status markers."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from taxilens.plans import daily, hourly, monthly, publish
from taxilens.sinks.csv import deliver_report, write_report_csv
from taxilens.sources.trips import scan_trips
from taxilens.sources.zones import load_zone_lookup
from tests.compare import assert_same_rows


def _parts(folder: str) -> list[str]:
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def test_all_reports_twice_to_two_destinations(spark, root, scratch):
    data = f"{root}/sf0.001"
    roots = [f"{scratch}/primary", f"{scratch}/replica"]
    trips_path, zones_path = f"{data}/trip_records.parquet", f"{data}/taxi_zones.parquet"
    for _ in range(2):
        counts = {r["report"]: r["row_count"] for r in publish.all_reports(spark, [trips_path], zones_path, roots).collect()}
    trips = scan_trips(spark, [trips_path])
    zones = load_zone_lookup(spark, zones_path)
    expected = {
        "monthly_tip_report": monthly.monthly_tip_report(trips),
        "monthly_tip_report_sql": monthly.monthly_tip_report_sql(trips),
        "hourly_pickup_report": hourly.hourly_pickup_report(trips),
        "daily_destination_report": daily.daily_destination_report(trips, zones),
    }
    for name, df in expected.items():
        rows = [tuple(r) for r in df.collect()]
        assert counts[name] == len(rows)
        for base in roots:
            assert len(_parts(f"{base}/{name}")) == 1
            assert publish.published_rows(spark, base, name) == len(rows)
            back = publish.read_published(spark, base, name)
            assert_same_rows([tuple(r) for r in back.collect()], rows, f"{name} at {base}")
    with open(_parts(f"{roots[0]}/monthly_tip_report")[0], encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0] == "YYYY-MM,tip_percentage,trips_number"
    assert [line.split(",")[0] for line in text[1:]] == ["2021-12", "2022-1", "2022-2"]
    with open(_parts(f"{roots[1]}/daily_destination_report")[0], encoding="utf-8") as fh:
        daily_text = fh.read().splitlines()
    assert daily_text[0].startswith("YYYY-MM-DD,DO0,avg_pax_DO0,avg_fare_DO0,stddev_fare_DO0,DO1")
    days = [line.split(",")[0] for line in daily_text[1:]]
    assert days == sorted(days)
    assert any(",null," in line for line in daily_text[1:])
    with open(_parts(f"{roots[0]}/hourly_pickup_report")[0], encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header[0] == "YYYY-MM-DD-HH" and header[1] == "perc_PU1" and header[-1] == "pref_payment" and len(header) == 269


def test_restart_republishes_only_incomplete_reports(spark, root, scratch):
    data = f"{root}/sf0.001"
    roots = [f"{scratch}/a", f"{scratch}/b"]
    trips_path, zones_path = f"{data}/trip_records.parquet", f"{data}/taxi_zones.parquet"
    first = {r["report"]: r["row_count"] for r in publish.all_reports(spark, [trips_path], zones_path, roots).collect()}
    # A stop in mid-write: partial rows on disk, status still 'writing'.
    partial = publish.read_published(spark, roots[0], "monthly_tip_report").limit(1).collect()
    publish._set_status(spark, roots[0], "monthly_tip_report", "writing", None, "stopped")
    write_report_csv(spark.createDataFrame(partial, "month string, tip_percentage double, trips_number bigint"), f"{roots[0]}/monthly_tip_report", ["month"])
    assert publish.published_rows(spark, roots[0], "monthly_tip_report") is None
    before = os.path.getmtime(_parts(f"{roots[0]}/hourly_pickup_report")[0])
    again = {r["report"]: r["row_count"] for r in publish.all_reports_restart(spark, [trips_path], zones_path, roots).collect()}
    assert again == first
    assert publish.read_published(spark, roots[0], "monthly_tip_report").count() == first["monthly_tip_report"]
    assert os.path.getmtime(_parts(f"{roots[0]}/hourly_pickup_report")[0]) == before


def test_each_report_is_marked_once_before_and_once_after_its_files(spark, root, scratch, monkeypatch):
    data, roots, marks, mark = f"{root}/sf0.001", [f"{scratch}/a", f"{scratch}/b"], {}, publish._set_status

    def noted(session, at, name, state, rows, run_id):
        marks.setdefault((at, name), []).append((state, rows, bool(_parts(f"{at}/{name}"))))
        mark(session, at, name, state, rows, run_id)

    monkeypatch.setattr(publish, "_set_status", noted)
    counts = publish.all_reports(spark, [f"{data}/trip_records.parquet"], f"{data}/taxi_zones.parquet", roots).collect()
    assert marks == {(at, name): [("writing", None, False), ("complete", rows, True)] for at in roots for name, rows in counts}
    status = spark.read.json(f"{roots[0]}/_status/monthly_tip_report").collect()
    assert [(r["report"], r["state"], r["row_count"]) for r in status] == [("monthly_tip_report", "complete", dict(counts)["monthly_tip_report"])]


def test_refresh_one_month_at_a_time(spark, root, scratch):
    data = f"{root}/odd"
    trips = scan_trips(spark, [f"{data}/trip_records.parquet"])
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    paths = []
    for name in names:
        path = f"{scratch}/incoming/{name}"
        trips.where(trips.source_file == name).write.parquet(path)
        paths.append(path)
    state, out = f"{scratch}/state", f"{scratch}/out"
    zones_path = f"{data}/taxi_zones.parquet"
    publish.refresh_reports_for_new_months(spark, paths[1:2], zones_path, state, [out])
    partial = publish.read_published(spark, out, "monthly_tip_report").collect()
    one = monthly.monthly_tip_report(scan_trips(spark, paths[1:2])).collect()
    assert_same_rows([tuple(r) for r in partial], [tuple(r) for r in one], "after one file")
    result = publish.refresh_reports_for_new_months(spark, [paths[2], paths[0], paths[1]], zones_path, state, [out])
    assert publish.published_rows(spark, out, "monthly_tip_report") == result.count()
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in monthly.monthly_tip_report(trips).collect()], "all files")
    zones = load_zone_lookup(spark, zones_path)
    for name, df in [
        ("hourly_pickup_report", hourly.hourly_pickup_report(trips)),
        ("daily_destination_report", daily.daily_destination_report(trips, zones)),
        ("monthly_tip_report_sql", monthly.monthly_tip_report_sql(trips)),
    ]:
        back = publish.read_published(spark, out, name)
        assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()], name)


def test_rows_of_an_ordered_report_are_computed_once_for_all_destinations(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def figure(n):
        computed.add(1)
        return n * 2

    report = spark.range(50, numPartitions=4).select((100 - F.col("id")).alias("n"), F.udf(figure, "long")("id").alias("twice"))
    paths = [f"{scratch}/first", f"{scratch}/second"]
    assert deliver_report(report.orderBy("n"), paths, ["n"], {"n": "N"}) == 50
    assert computed.value == 50
    for path in paths:
        (part,) = _parts(path)
        with open(part, encoding="utf-8") as fh:
            assert fh.read().splitlines() == ["N,twice", *(f"{n},{(100 - n) * 2}" for n in range(51, 101))]


def test_an_empty_report_and_null_periods_are_delivered(spark, scratch):
    schema = "period string, trips bigint"
    assert deliver_report(spark.createDataFrame([], schema).orderBy("period"), [f"{scratch}/empty"], ["period"]) == 0
    rows = [("b", 2), (None, 1), ("a", None), ("a", None)]
    assert deliver_report(spark.createDataFrame(rows, schema).orderBy("period"), [f"{scratch}/nulls"], ["period"]) == 4
    with open(_parts(f"{scratch}/nulls")[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["period,trips", "null,1", "a,null", "a,null", "b,2"]
