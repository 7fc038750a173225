"""Streams fed in several micro-batches end equal to the batch reports, and resume after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilens.plans import daily, hourly, monthly, quality
from taxilens.sources.trips import scan_trips
from taxilens.sources.zones import load_zone_lookup
from taxilens.streaming import reports as streams
from taxilens.streaming.runner import run_to_end, trip_stream
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def arrivals(spark, root, tmp_path_factory):
    """The odd trip table split into five files, read one file per micro-batch."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    trips = scan_trips(spark, [f"{root}/odd/trip_records.parquet"])
    trips.repartition(5).write.mode("overwrite").parquet(folder)
    return folder, trips


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_tip_stats_over_batches(spark, arrivals, tmp_path):
    folder, trips = arrivals
    query = streams.monthly_tip_stats(trip_stream(spark, folder, max_files_per_trigger=1), str(tmp_path / "out"), str(tmp_path / "ck"))
    run_to_end(query)
    assert len(query.recentProgress) >= 5
    got = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(_rows(got), _rows(monthly.monthly_tip_report(trips)), "stream monthly")


def test_hourly_streams_over_batches(spark, arrivals, tmp_path):
    folder, trips = arrivals
    cases = [
        (streams.hourly_zone_counts, hourly.hourly_zone_counts(trips)),
        (streams.hourly_tip_stats, hourly.hourly_tip_stats(trips)),
        (streams.hourly_preferred_payment, hourly.hourly_preferred_payment(trips)),
    ]
    for i, (start, expected) in enumerate(cases):
        out, ck = str(tmp_path / f"out{i}"), str(tmp_path / f"ck{i}")
        run_to_end(start(trip_stream(spark, folder, max_files_per_trigger=2), out, ck))
        assert_same_rows(_rows(spark.read.parquet(out)), _rows(expected), start.__name__)


def test_daily_top_destinations_over_batches(spark, root, arrivals, tmp_path):
    folder, trips = arrivals
    zones = load_zone_lookup(spark, f"{root}/odd/taxi_zones.parquet")
    out = str(tmp_path / "out")
    run_to_end(streams.daily_top_destinations(trip_stream(spark, folder, max_files_per_trigger=1), zones, out, str(tmp_path / "ck")))
    assert_same_rows(_rows(spark.read.parquet(out)), _rows(daily.daily_top_destinations(trips, zones)), "stream daily")


def test_quality_counts_compare_with_all_earlier_rows(spark, arrivals, tmp_path):
    folder, trips = arrivals
    counts, distinct = str(tmp_path / "c"), str(tmp_path / "d")
    for q in streams.trip_quality_counts(trip_stream(spark, folder, max_files_per_trigger=1), counts, distinct, str(tmp_path / "ck")):
        run_to_end(q)
    got = streams.read_quality_counts(spark, counts, distinct)
    assert_same_rows(_rows(got), _rows(quality.trip_quality_summary(trips)), "stream quality")


def test_quarantine_stream_splits_every_row_once(spark, arrivals, tmp_path):
    folder, trips = arrivals
    out = str(tmp_path / "out")
    run_to_end(streams.quarantine_trips(trip_stream(spark, folder, max_files_per_trigger=1), out, str(tmp_path / "ck")))
    written = spark.read.parquet(out)
    assert written.count() == trips.count()
    quarantined = written.where(F.col("status") == "quarantine").drop("status", "batch_id")
    assert_same_rows(_rows(quarantined), _rows(quality.quarantine_trips(trips)), "stream quarantine")


def test_restart_neither_loses_nor_repeats(spark, root, tmp_path):
    """Half the files arrive, the query stops; the rest arrive and a new run resumes."""
    trips = scan_trips(spark, [f"{root}/odd/trip_records.parquet"])
    landing = str(tmp_path / "landing")
    parts = trips.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.mode("append").parquet(landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(streams.hourly_zone_counts(trip_stream(spark, landing), out, ck))
    parts[1].write.mode("append").parquet(landing)
    run_to_end(streams.hourly_zone_counts(trip_stream(spark, landing), out, ck))
    expected = hourly.hourly_zone_counts(spark.read.parquet(landing))
    assert_same_rows(_rows(spark.read.parquet(out)), _rows(expected), "restart")
    assert_same_rows(_rows(spark.read.parquet(out)), _rows(hourly.hourly_zone_counts(trips)), "restart total")


def test_watermark_drops_only_late_rows(spark, arrivals, tmp_path):
    folder, trips = arrivals
    out = str(tmp_path / "out")
    run_to_end(streams.hourly_zone_counts_watermarked(trip_stream(spark, folder, max_files_per_trigger=1), out, str(tmp_path / "ck")))
    got = {(r["hour"], r["pu_location_id"]): r["trips"] for r in spark.read.parquet(out).collect()}
    exact = {(r["hour"], r["pu_location_id"]): r["trips"] for r in hourly.hourly_zone_counts(trips).collect()}
    assert got, "closed hours are published"
    assert set(got) <= set(exact)
    assert all(got[k] <= exact[k] for k in got)


def test_line_ingestion_resumes_without_loss_or_repeats(spark, root, tmp_path):
    from taxilens.sources import lines
    from taxilens.streaming.runner import line_stream

    raw = spark.read.parquet(f"{root}/odd/trip_lines.parquet")
    landing = str(tmp_path / "landing")
    first, second = raw.randomSplit([0.4, 0.6], seed=5)
    first.repartition(3).write.mode("append").parquet(landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(streams.ingest_trip_lines(line_stream(spark, landing, max_files_per_trigger=1), out, ck))
    second.repartition(2).write.mode("append").parquet(landing)
    run_to_end(streams.ingest_trip_lines(line_stream(spark, landing, max_files_per_trigger=1), out, ck))
    got = lines.read_parsed(spark, out)
    ids = [r[0] for r in got.select("line_id").collect()] + [r[0] for r in lines.read_rejected(spark, out).select("line_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in raw.select("line_id").collect())
    assert_same_rows(_rows(got), _rows(lines.parse_trip_lines(raw)), "ingested lines")
