"""Jobs over seven made-up trips whose results are worked out by hand."""

from __future__ import annotations

import math

import pytest

from taxilens import jobs
from taxilens.plans import quality
from taxilens.streaming import reports as streams
from taxilens.streaming.runner import run_to_end, trip_stream
from tests.trips import at, trip, trips_df

MORNING, NIGHT, LATER = at("2022-01-10", 8, 15), at("2022-02-01", 0, 5), at("2022-03-01")
TRIPS = [
    trip(),
    trip(payment_type=2, tip_amount=0.0),
    trip(payment_type=2, tip_amount=1.0, pu_location_id=3),
    trip(tip_amount=math.nan),
    trip(payment_type=None),
    trip(tpep_pickup_datetime=LATER),
    trip(tpep_pickup_datetime=NIGHT, tip_amount=3.0, tolls_amount=1.0, total_amount=13.0),
]
ZONES = [(1, "Queens", "Astoria, N", "Boro Zone"), (2, None, "Two", None), (3, "A", "x", "s"), (3, "B", "y", "s")]
ONE, TWO, THREE = "Queens/Astoria, N/Boro Zone", "/Two/", "B/y/s"
H8, H0 = "2022-01-10-08", "2022-02-01-00"

EXPECTED = {
    "prepare_pickup_trips": [(MORNING, 1, 1, 2.0), (MORNING, 1, 2, 0.0), (MORNING, 3, 2, 1.0), (NIGHT, 1, 1, 3.0)],
    "tip_trips_view": [("2022-1", 1, 2.0, 0.0, 12.8), ("2022-2", 1, 3.0, 1.0, 13.0)],
    "zone_monthly_summary": [("2022-1", 1, 2, 1, 0.15625), ("2022-1", 3, 1, 0, None), ("2022-2", 1, 1, 1, 0.25)],
    "hourly_payment_counts": [(H8, 1, 1), (H8, 2, 2), (H0, 1, 1)],
    "hourly_zone_share": [(H8, 1, 2, 3, 66.67), (H8, 3, 1, 3, 33.33), (H0, 1, 1, 1, 100.0)],
    "hourly_zone_share_labelled": [(H8, 1, ONE, 66.67), (H8, 3, THREE, 33.33), (H0, 1, ONE, 100.0)],
    "borough_hourly_shares": [(H8, "B", 1, 33.33), (H8, "Queens", 2, 66.67), (H0, "Queens", 1, 100.0)],
    "join_hourly_totals": [(H8, 1, 2, 3), (H8, 3, 1, 3), (H0, 1, 1, 1)],
    "join_hourly_metrics": [
        (H8, 1, 66.67, 1.0, math.sqrt(2 / 3), 2), (H8, 3, 33.33, 1.0, math.sqrt(2 / 3), 2), (H0, 1, 100.0, 3.0, 0.0, 1),
    ],
    "daily_top_pickups": [
        ("2022-01-10", 1, 1, ONE, 2, 1.0), ("2022-01-10", 2, 3, THREE, 1, 1.0), ("2022-02-01", 1, 1, ONE, 1, 3.0),
    ],
    "daily_zone_flows": [
        ("2022-01-10", 1, 1, 2, 3, ONE, TWO), ("2022-01-10", 2, 3, 2, 1, THREE, TWO), ("2022-02-01", 1, 1, 2, 1, ONE, TWO),
    ],
    "misfiled_trips": [("trips_2022-01", "2022-02", 1, NIGHT, NIGHT), ("trips_2022-01", "2022-03", 1, LATER, LATER)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    trips_df(spark, TRIPS).write.parquet(f"{path}/trip_records.parquet")
    zones = spark.createDataFrame(ZONES, "location_id bigint, borough string, zone string, service_zone string")
    zones.write.parquet(f"{path}/taxi_zones.parquet")
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, folder, name):
    found = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)
    wanted = sorted(EXPECTED[name], key=str)
    assert len(found) == len(wanted)
    for row, right in zip(found, wanted):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in right)


def test_card_payments_keep_whole_rows(spark, folder):
    found = [tuple(r) for r in jobs.filter_card_payments(spark, folder).collect()]
    assert sorted(map(str, found)) == sorted(str(TRIPS[i]) for i in (0, 3, 5, 6))


def test_repeated_rows_compare_zero_nan_and_null(spark, tmp_path):
    rows = [
        trip(fare_amount=0.0), trip(fare_amount=-0.0),
        trip(tip_amount=math.nan), trip(tip_amount=math.nan),
        trip(passenger_count=None), trip(ratecode_id=None),  # other values at the same places: not equal
    ]
    trips = trips_df(spark, rows)
    summary = quality.trip_quality_summary(trips).collect()
    assert [(r["rows"], r["nan_rows"], r["repeated_rows"]) for r in summary] == [(6, 2, 2)]
    trips.repartition(3).write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "counts"), str(tmp_path / "distinct")
    for query in streams.trip_quality_counts(trip_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), *out, str(tmp_path / "ck")):
        run_to_end(query)
    assert streams.read_quality_counts(spark, *out).collect() == summary


def test_a_row_behind_the_watermark_is_dropped(spark, tmp_path):
    landing = str(tmp_path / "in")
    # One file a batch. A batch drops rows by the watermark that the batch before it ran with: the
    # second 10 o'clock trip comes after hour 10 has closed.
    for hour in (10, 15, 16, 10, 20, 23):
        trips_df(spark, [trip(tpep_pickup_datetime=at("2022-01-10", hour))]).coalesce(1).write.mode("append").parquet(landing)
    out = str(tmp_path / "out")
    stream = trip_stream(spark, landing, max_files_per_trigger=1)
    run_to_end(streams.hourly_zone_counts_watermarked(stream, out, str(tmp_path / "ck")))
    counts = {r["hour"]: r["trips"] for r in spark.read.parquet(out).collect()}
    assert (counts["2022-01-10-10"], counts["2022-01-10-15"]) == (1, 1)
