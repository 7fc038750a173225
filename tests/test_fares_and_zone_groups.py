"""Unusual fares and groups of zones, on small made-up trips."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest

from taxilens.plans import fares, zone_groups
from tests.trips import at, trip, trips_df


def _charged(pick: random.Random, route: int, fare=lambda miles, minutes: 3 + 2.5 * miles + 0.5 * minutes, **changes):
    miles, minutes = pick.uniform(0.5, 15), pick.uniform(5, 60)
    begin = at("2022-01-10") + timedelta(minutes=pick.randrange(9999))
    known = {"trip_distance": miles, "fare_amount": fare(miles, minutes), "pu_location_id": route, "do_location_id": route}
    return trip(tpep_pickup_datetime=begin, tpep_dropoff_datetime=begin + timedelta(minutes=minutes), **(known | changes))


def test_wrong_fares_stand_out_and_flat_fares_do_not(spark):
    pick = random.Random(3)
    rows = [_charged(pick, 1) for _ in range(600)]
    rows += [_charged(pick, 2, lambda *_: 150.0) for _ in range(80)]  # a flat fare, far from the tariff
    rows += [_charged(pick, 1, lambda a, b, by=by: (3 + 2.5 * a + 0.5 * b) * by, extra=9.0) for by in (10, 0.1) for _ in range(10)]
    rows += [_charged(pick, 5, lambda a, b: (3 + 2.5 * a + 0.5 * b) * 10, extra=9.0)]  # the only trip of its route
    rows += [_charged(pick, 1, trip_distance=150_000.0, fare_amount=60.0)]  # the distance is wrong, not the fare
    rows += [_charged(pick, 1, fare_amount=-20.0), _charged(pick, 1, fare_amount=None), _charged(pick, 1, tip_amount=float("nan"))]
    rows += rows[:5]
    found = fares.unusual_fares(fares.charged_trips(trips_df(spark, rows))).collect()
    assert len(found) == len(rows) - 3
    assert all(0 < r["expected_fare"] < 400 for r in found)
    wrong = [r for r in found if r["extra"] == 9.0]
    assert len(wrong) == 21 and all(r["unusual"] for r in wrong)
    rest = [r for r in found if r["extra"] != 9.0 and r["unusual"]]
    assert len(rest) <= 0.01 * len(found), rest
    assert fares.unusual_fares(fares.charged_trips(trips_df(spark, []))).count() == 0


def test_a_single_trip_has_an_expected_fare(spark):
    (row,) = fares.unusual_fares(fares.charged_trips(trips_df(spark, [trip()]))).collect()
    assert row["expected_fare"] == pytest.approx(10.0) and not row["unusual"]


def test_zones_with_planted_weeks_are_recovered(spark):
    pick = random.Random(5)
    busy = {0: (8, 9), 1: (18, 19, 20), 2: (2,)}  # hours of the day
    rows = []
    for zone in range(1, 31):
        for _ in range(60):
            begin = at("2022-01-10", pick.choice(busy[zone % 3])) + timedelta(days=pick.randrange(7))
            rows.append(trip(tpep_pickup_datetime=begin, pu_location_id=zone))
    runs = []
    for some in (rows, pick.sample(rows, len(rows))):
        runs.append(sorted(map(tuple, zone_groups.zone_profile_groups(trips_df(spark, some), 3).collect())))
    assert runs[0] == runs[1]
    assert all(trips == 60 for _, trips, *_ in runs[0])
    assert len({(zone % 3, group) for zone, _, group, _ in runs[0]}) == 3 == len({group for *_, group, _ in runs[0]})


def test_equal_profiles_share_a_group(spark):
    rows = [trip(pu_location_id=zone, tpep_pickup_datetime=at("2022-01-10", hour)) for zone, hour in ((1, 8), (2, 8), (2, 8), (3, 9))]
    found = zone_groups.zone_profile_groups(trips_df(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, 0.0), (2, 2, 1, 0.0), (3, 1, 2, 0.0)]
    assert zone_groups.zone_profile_groups(trips_df(spark, [])).count() == 0


def test_no_profile_is_nearer_to_another_centre():
    pick = np.random.default_rng(2)
    for groups in (1, 4, 9):
        counts = pick.integers(0, 4, (40, 12)) + np.eye(12, dtype=int)[pick.integers(0, 12, 40)]
        weights = counts.sum(1).astype(float)
        profiles = counts / weights[:, None]
        group = zone_groups.group_profiles(profiles, weights, groups)
        centres = np.stack([counts[group == g].sum(0) / weights[group == g].sum() for g in range(groups)])
        far = np.sqrt(((profiles[:, None] - centres) ** 2).sum(2))
        assert (far[np.arange(40), group] <= far.min(1) * (1 + 1e-6)).all()
