"""Physical plans: filters reach the scan, lookups broadcast, top-k is limited early, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from taxilens.plans import daily, hourly, monthly
from taxilens.sources.trips import scan_trips
from taxilens.sources.zones import load_zone_lookup


@pytest.fixture(scope="module")
def inputs(spark, root):
    return scan_trips(spark, [f"{root}/sf0.001/trip_records.parquet"]), load_zone_lookup(spark, f"{root}/sf0.001/taxi_zones.parquet")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_are_pushed_into_the_scan(inputs):
    trips, _ = inputs
    text = plan(monthly.monthly_tip_report(trips))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in text
    assert "EqualTo(payment_type,1)" in text and "GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_label_join_is_broadcast_and_topk_limited(inputs):
    trips, zones = inputs
    text = plan(daily.daily_top_destinations(trips, zones))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "WindowGroupLimit" in text


def test_wide_hourly_report_scans_trips_once(inputs):
    trips, _ = inputs
    text = plan(hourly.hourly_pickup_report(trips))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)) == 1
    assert "BroadcastHashJoin" not in text and "SortMergeJoin" not in text


def test_no_python_in_reports(inputs):
    trips, zones = inputs
    for df in [monthly.monthly_tip_report(trips), hourly.hourly_pickup_report(trips), daily.daily_destination_report(trips, zones)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
