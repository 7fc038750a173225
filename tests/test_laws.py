"""Relations that must hold between reports, checked on the odd tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxilens.plans import daily, hourly, monthly, quality
from taxilens.sources import lines
from taxilens.sources.trips import scan_trips
from taxilens.sources.zones import load_zone_lookup, read_zone_file


@pytest.fixture(scope="module")
def odd(spark, root):
    folder = f"{root}/odd"
    return (
        scan_trips(spark, [f"{folder}/trip_records.parquet"]),
        load_zone_lookup(spark, f"{folder}/taxi_zones.parquet"),
        folder,
    )


def test_zone_counts_sum_to_hour_counts(odd):
    trips, _, _ = odd
    per_hour = {r["hour"]: r["trips"] for r in hourly.hourly_trip_counts(trips).collect()}
    summed = Counter()
    for r in hourly.hourly_zone_counts(trips).collect():
        summed[r["hour"]] += r["trips"]
    assert dict(summed) == per_hour


def test_payment_breakdown_contains_card_report(odd):
    trips, _, _ = odd
    card = {r["month"]: (r["tip_percentage"], r["trips_number"]) for r in monthly.monthly_tip_report(trips).collect()}
    by_type = {
        r["month"]: (r["tip_percentage"], r["trips_number"])
        for r in monthly.monthly_tip_report_by_payment(trips).where(F.col("payment_type") == 1).collect()
    }
    assert card.keys() == by_type.keys()
    for month, (mean, n) in card.items():
        assert by_type[month][1] == n and by_type[month][0] == pytest.approx(mean, rel=1e-12)


def test_borough_split_adds_up(odd):
    trips, zones, _ = odd
    total = {r["month"]: r["trips_number"] for r in monthly.monthly_tip_report(trips).collect()}
    split = Counter()
    for r in monthly.monthly_tip_by_pickup_borough(trips, zones).collect():
        split[r["month"]] += r["trips_number"]
    assert dict(split) == total


def test_reconciliation_law(odd):
    trips, _, _ = odd
    sql = {r["month"]: r["trips_number"] for r in monthly.monthly_tip_report_sql(trips).collect()}
    for r in monthly.monthly_report_reconciliation(trips).collect():
        assert r["trips_number_sql"] == r["trips_number"] + r["undefined_ratio_trips"] == sql[r["month"]]


def test_valid_lines_are_the_parsed_rows(spark, odd):
    _, _, folder = odd
    raw = spark.read.parquet(f"{folder}/trip_lines.parquet")
    valid = sum(r["lines"] for r in lines.trip_lines_quality_summary(raw).collect() if r["outcome"] == "valid")
    assert valid == lines.parse_trip_lines(raw).count()
    assert sum(r["lines"] for r in lines.trip_lines_quality_summary(raw).collect()) == raw.count()


def test_ranking_and_top_k_agree(odd):
    trips, zones, _ = odd
    ranked = {(r["day"], r["rank"]): r["do_location_id"] for r in daily.daily_destination_ranking(trips).where("rank <= 5").collect()}
    top = {(r["day"], r["rank"]): r["do_location_id"] for r in daily.daily_top_destinations(trips, zones).collect()}
    assert ranked == top


def test_quarantine_and_clean_rows_cover_input(spark, odd, scratch):
    trips, _, _ = odd
    returned = quality.quarantine_trips(trips, f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/q/status=clean")
    assert returned.count() + clean.count() == trips.count()
    assert clean.where(F.size("reasons") > 0).count() == 0


def test_duplicates_match_quality_summary(odd):
    trips, _, _ = odd
    extra_copies = sum(r["copies"] - 1 for r in quality.duplicate_trip_rows(trips).collect())
    repeated = sum(r["repeated_rows"] for r in quality.trip_quality_summary(trips).collect())
    assert extra_copies == repeated


def test_reference_check_counts(spark, odd):
    trips, _, folder = odd
    raw = read_zone_file(spark, f"{folder}/taxi_zones.parquet")
    rows = {r["location_id"]: r for r in quality.zone_reference_check(trips, raw).collect()}
    known = {r["location_id"] for r in raw.select("location_id").distinct().collect()}
    for zone_id, r in rows.items():
        assert (r["entries"] == 0) == (zone_id not in known)
        assert r["entries"] >= 2 or r["pickups"] + r["dropoffs"] > 0
