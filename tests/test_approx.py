"""Approximate reports checked against brute-force exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from taxilens.functions.columns import day_key, tip_ratio
from taxilens.operators.cleaning import prepare_dropoff_trips, prepare_tip_trips
from taxilens.plans import daily, hourly, monthly, quality
from taxilens.sources.trips import scan_trips


@pytest.fixture(scope="module")
def trips(spark, root):
    return scan_trips(spark, [f"{root}/sf0.01/trip_records.parquet"])


def rank_ok(values: list[float], estimate: float, q: float, eps: float) -> bool:
    """True when ``estimate`` is a value of the group whose rank lies within eps*n of q*n."""
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return any(abs(r - q * n) <= eps * n + 1 for r in ranks)


def test_daily_fare_quantiles(trips):
    groups = defaultdict(list)
    rows = prepare_dropoff_trips(trips).select(day_key("pickup_ts").alias("day"), "do_location_id", "fare_amount").collect()
    for r in rows:
        groups[(r["day"], r["do_location_id"])].append(r["fare_amount"])
    result = daily.approx_daily_fare_quantiles(trips).collect()
    assert len(result) == len(groups)
    for r in result:
        values = groups[(r["day"], r["do_location_id"])]
        assert r["trips"] == len(values)
        assert rank_ok(values, r["fare_p50"], 0.5, 0.01) and rank_ok(values, r["fare_p90"], 0.9, 0.01)


def test_monthly_ratio_quantiles(trips):
    groups = defaultdict(list)
    for r in prepare_tip_trips(trips).select("pickup_ts", tip_ratio().alias("ratio")).collect():
        if r["ratio"] is not None:
            groups[f"{r['pickup_ts'].year}-{r['pickup_ts'].month}"].append(r["ratio"])
    for r in monthly.approx_monthly_tip_ratio_quantiles(trips).collect():
        values = groups[r["month"]]
        assert r["trips_number"] == len(values)
        for q, col in [(0.25, "ratio_p25"), (0.5, "ratio_p50"), (0.75, "ratio_p75"), (0.99, "ratio_p99")]:
            assert rank_ok(values, r[col], q, 0.001), (r["month"], col)


def test_hourly_median_and_distinct_zones(trips):
    exact = {r["hour"]: r for r in hourly.hourly_zone_counts(trips).groupBy("hour").agg({"pu_location_id": "count", "trips": "sum"}).collect()}
    distinct = hourly.approx_hourly_distinct_zones(trips).collect()
    within = 0
    for r in distinct:
        true = exact[r["hour"]]["count(pu_location_id)"]
        assert r["distinct_zones"] <= r["trips"]
        within += abs(r["distinct_zones"] - true) <= 0.1 * true
    assert within >= 0.95 * len(distinct)
    medians = hourly.approx_hourly_tip_median(trips).collect()
    assert len(medians) == len(exact)


def test_distinct_rows_estimate(trips):
    exact = {r["source_file"]: r for r in quality.trip_quality_summary(trips).collect()}
    for r in quality.approx_distinct_trip_rows(trips).collect():
        true = exact[r["source_file"]]["rows"] - exact[r["source_file"]]["repeated_rows"]
        assert r["rows"] == exact[r["source_file"]]["rows"]
        assert r["distinct_rows"] <= r["rows"] and abs(r["distinct_rows"] - true) <= 0.06 * true


def test_sampled_report_within_bounds(trips):
    exact = {r["month"]: r for r in monthly.monthly_tip_report(trips).collect()}
    sd = {}
    for r in prepare_tip_trips(trips).select("pickup_ts", tip_ratio().alias("ratio")).collect():
        if r["ratio"] is not None:
            sd.setdefault(f"{r['pickup_ts'].year}-{r['pickup_ts'].month}", []).append(r["ratio"])
    f = 0.1
    first = monthly.sampled_monthly_tip_report(trips, f, seed=11).collect()
    again = monthly.sampled_monthly_tip_report(trips, f, seed=11).collect()
    assert first == again
    for r in first:
        n = exact[r["month"]]["trips_number"]
        values = sd[r["month"]]
        mean = sum(values) / len(values)
        s = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        assert abs(r["trips_number"] - n) <= 3 * math.sqrt(n * (1 - f) / f) + 1
        assert abs(r["tip_percentage"] - exact[r["month"]]["tip_percentage"]) <= 3 * s / math.sqrt(f * n)


def test_approx_daily_top_destinations(trips):
    counts = defaultdict(dict)
    for r in daily.daily_trip_counts(trips).collect():
        counts[r["day"]][r["do_location_id"]] = r["trips"]
    result = defaultdict(list)
    for r in daily.approx_daily_top_destinations(trips).collect():
        result[r["day"]].append(r)
    for day, zones in counts.items():
        total = sum(zones.values())
        ordered = sorted(zones.values(), reverse=True)
        c5 = ordered[min(4, len(ordered) - 1)]
        listed = {r["do_location_id"] for r in result[day]}
        assert len(result[day]) == min(5, len(zones))
        for r in result[day]:
            assert abs(r["trips"] - zones[r["do_location_id"]]) <= 0.01 * total
            assert zones[r["do_location_id"]] >= c5 - 0.02 * total
        assert all(z in listed for z, c in zones.items() if c > c5 + 0.02 * total)
