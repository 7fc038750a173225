"""Busy taxis, forecasts, revisions, near repeats and stored summaries, on small made-up trips."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from taxilens.plans import busy, forecast, hourly, monthly, publish, repeats, summaries
from taxilens.sources.trips import MissingColumnError
from tests.trips import at, trip, trips_df


def _ride(begin, end, **changes):
    return trip(tpep_pickup_datetime=begin, tpep_dropoff_datetime=end, **changes)


def test_busy_taxis_by_hand(spark):
    day = "2022-01-10"
    rides = [
        _ride(at(day, 8, 30), at(day, 11, 30)),  # the only one under way from 10 to 11
        _ride(at(day, 8, 45), at(day, 9)),  # ends as the hour does
        _ride(at(day, 9), at(day, 9, 15)),  # begins as another ends
        _ride(at(day, 9, 15), at(day, 9, 15, 0, 1)),  # a microsecond
        _ride(at(day, 9, 20), at(day, 9, 20)),  # no time under way
        _ride(at(day, 9, 50), at(day, 9, 40)),
        _ride(at("2022-02-28", 23, 30), at("2022-03-04")),  # reaches over the end of the period
        _ride(at("2021-11-30", 23), at("2021-12-01", 5)),  # began before it
    ]
    found = {r["hour"]: tuple(r)[1:] for r in busy.hourly_busy_taxis(trips_df(spark, rides)).collect()}
    assert found == {
        f"{day}-08": (2, 2, 0.75),
        f"{day}-09": (3, 2, pytest.approx(1.25 + 1 / 3_600_000_000, rel=1e-12)),
        f"{day}-10": (1, 1, 1.0),
        f"{day}-11": (1, 1, 0.5),
        "2022-02-28-23": (1, 1, 0.5),
    }
    assert busy.hourly_busy_taxis(trips_df(spark, [])).count() == 0


def test_zone_balance_by_hand(spark):
    rides = [
        _ride(at("2022-01-10", 8), at("2022-01-10", 7, 50), pu_location_id=1, do_location_id=2),  # drop-off before pickup
        _ride(at("2022-01-10", 23, 50), at("2022-01-11", 0, 10), pu_location_id=1, do_location_id=2),  # after midnight
        _ride(at("2022-01-10", 9), at("2022-01-10", 9, 5), pu_location_id=2, do_location_id=2),
    ]
    found = sorted(map(tuple, hourly.hourly_zone_balance(trips_df(spark, rides)).collect()))
    assert found == [
        ("2022-01-10-07", 2, 0, 1, 1), ("2022-01-10-08", 1, 1, 0, -1), ("2022-01-10-09", 2, 1, 1, 1),
        ("2022-01-10-23", 1, 1, 0, -2), ("2022-01-11-00", 2, 0, 1, 1),
    ]


def test_forecast_learns_from_earlier_trips_only(spark):
    pick = random.Random(4)
    begin = at("2022-01-03")
    hours = [begin + timedelta(hours=h) for h in range(28 * 24)]
    # Zone 1 is busy in the morning, zone 2 has a single trip, zone 3 appears too late.
    early = [_ride(h, h, pu_location_id=1) for h in hours for _ in range(pick.randrange(9) if h.hour == 8 else pick.randrange(2))]
    early.append(_ride(hours[50], hours[50], pu_location_id=2))
    late = [_ride(at("2022-01-31", 8), at("2022-01-31", 9), pu_location_id=zone) for zone in (1, 1, 3)]
    runs = []
    for rows in (early, early + late):
        table = forecast.zone_demand_forecast(trips_df(spark, rows), "2022-01-31", start="2022-01-03")
        runs.append({(r["hour"], r["pu_location_id"]): r for r in table.collect()})
    assert len(runs[0]) == 2 * 168 and {zone for _, zone in runs[1]} == {1, 2}
    assert {k: r["forecast"] for k, r in runs[0].items()} == {k: r["forecast"] for k, r in runs[1].items()}
    assert runs[0]["2022-01-31-08", 1]["trips"] == 0 and runs[1]["2022-01-31-08", 1]["trips"] == 2
    morning = [r["forecast"] for (hour, zone), r in runs[0].items() if zone == 1 and hour.endswith("-08")]
    assert len(morning) == 7 and 3 < sum(morning) / 7 < 5
    assert 0.5 < sum(r["forecast"] for (_, zone), r in runs[0].items() if zone == 2) * 4 < 1.5


def test_revisions_follow_the_files(spark):
    rows = [
        trip(source_file="a", tip_amount=2.0, total_amount=10.0),
        trip(source_file="b", tip_amount=4.0, total_amount=10.0),
        trip(source_file="b", tip_amount=1.0, total_amount=10.0, tpep_pickup_datetime=at("2022-02-03")),
        trip(source_file="c", tip_amount=1.0, total_amount=5.0, tolls_amount=5.0),
    ]
    sums = monthly.monthly_tip_sums(trips_df(spark, rows))
    assert [tuple(r) for r in monthly.tip_figure_revisions(sums).collect()] == [
        ("a", "2022-1", 1, 0.2, None, None), ("b", "2022-1", 2, pytest.approx(0.3), 1, 0.2), ("b", "2022-2", 1, 0.1, None, None),
    ]


def test_near_repeats_equal_brute_force(spark):
    pick = random.Random(8)
    base = at("2022-01-10", 8, 59)
    rides = []
    for _ in range(150):
        begin = base + timedelta(seconds=pick.randrange(200), microseconds=pick.choice([0, 0, 1]))
        end = begin + timedelta(seconds=600 + pick.randrange(60))
        rides.append((begin, end, pick.choice([12.0, 12.5, 13.0, 13.01, -12.0]), pick.choice([1, 2])))
    rides += rides[:20]
    rows = [_ride(b, e, total_amount=t, pu_location_id=z) for b, e, t, z in rides] + [trip(total_amount=None), trip(total_amount=float("nan"))]
    once = sorted({(z, b, e, round(t * 100)) for b, e, t, z in rides})
    minute = timedelta(seconds=60)
    want = [
        (1, a[0], 2, *a[1:], *b[1:])
        for a, b in itertools.combinations(once, 2)
        if a[0] == b[0] and b[1] - a[1] <= minute and abs(b[2] - a[2]) <= minute and abs(b[3] - a[3]) <= 100
    ]
    assert sorted(map(tuple, repeats.near_repeated_trips(trips_df(spark, rows)).collect())) == sorted(want)


def test_stored_fare_summaries_answer_any_period(spark, scratch):
    rows = [trip(tpep_pickup_datetime=at(f"2022-01-{day:02}"), fare_amount=float(day * 100 + k)) for day in (1, 2, 3) for k in range(100)]
    trips = trips_df(spark, rows)
    for part in (0, 1):  # two deliveries, kept side by side
        some = trips.where(F.col("fare_amount").cast("int") % 2 == part)
        summaries.daily_fare_summaries(some).write.mode("append").parquet(f"{scratch}/summaries")
    stored = spark.read.parquet(f"{scratch}/summaries")
    for first, last, count, middle in (("2022-01-02", "2022-01-03", 100, 250), ("2022-01-01", "2022-01-04", 300, 250)):
        (row,) = summaries.fare_quantiles(stored, first, last).collect()
        assert row["trips"] == count and abs(row["fare_p50"] - middle) <= max(0.02 * count, 1) and row["tip_p90"] == 2.0
    assert summaries.fare_quantiles(stored, "2023-01-01", "2023-01-02").count() == 0


def test_file_overlap_counts_distinct_shared_rows(spark):
    shared = [trip(fare_amount=float(i), source_file=name) for i in range(50) for name in "ab"]
    rows = shared + shared[:10] + [trip(fare_amount=None, source_file=name) for name in "abc"]
    rows += [trip(fare_amount=float("nan"), source_file=name) for name in "bc"]
    found = summaries.file_overlap(summaries.file_summaries(trips_df(spark, rows)))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 51), ("a", "c", 1), ("b", "c", 2)]


def test_import_names_a_missing_column(spark, root, scratch):
    trips_df(spark, [trip()]).drop("fare_amount").write.parquet(f"{scratch}/yellow_tripdata_2022-01")
    with pytest.raises(MissingColumnError, match="fare_amount"):
        publish.import_trip_files(spark, [f"{scratch}/yellow_tripdata_2022-01"], f"{root}/odd/taxi_zones.parquet", [f"{scratch}/out"])
