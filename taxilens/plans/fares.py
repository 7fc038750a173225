"""Fares that don't fit their trip, such as mistyped amounts.

The usual fare of a trip comes in two steps.  The tariff, a start price with a price per mile
and per minute, is fitted to the median fares of trips of like distance and duration, so that
single wrong amounts don't count.  A route's own habit (a flat fare, a surcharge) is the median
of its fares against the tariff; rare routes stay near the tariff.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.columns import wall_micros
from taxilens.operators.cleaning import drop_nan_rows, filter_pickup_period

ROUTE = ["pu_location_id", "do_location_id"]
#: A band of distances or durations reaches from one value to this many times as much.
BAND = 1.25
#: A recorded distance counts only as far as a taxi gets in the time.
MILES_PER_MINUTE = 1.25
#: A route with this many trips is believed half-way.
ROUTE_TRIPS = 10


def charged_trips(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Trips of the period that took time, covered a distance and were charged for; refunds are left out."""
    kept = filter_pickup_period(drop_nan_rows(trips), start, end)
    return kept.where("tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0 AND fare_amount > 0")


def _minutes() -> Column:
    return (wall_micros("tpep_dropoff_datetime") - wall_micros("tpep_pickup_datetime")) / 60_000_000


def _miles() -> Column:
    return F.least("trip_distance", _minutes() * MILES_PER_MINUTE)


def fit_tariff(charged: DataFrame) -> tuple[float, float, float]:
    """Start price, price per mile and price per minute, none of them negative; zeros without trips.

    Only the bands' medians reach the driver: their number depends on how widely distances and
    durations range, not on how many trips there are.
    """
    bands = [F.floor(F.log(one) / float(np.log(BAND))) for one in (_miles(), _minutes())]
    cells = (
        charged.groupBy(bands[0].alias("miles_band"), bands[1].alias("minutes_band"))
        .agg(F.avg(_miles()), F.avg(_minutes()), F.percentile_approx("fare_amount", 0.5), F.count("*"))
        .orderBy("miles_band", "minutes_band")
        .collect()
    )
    if not cells:
        return 0.0, 0.0, 0.0
    miles, minutes, fare, count = np.array([tuple(c)[2:] for c in cells], float).T
    measures = np.column_stack([np.ones(len(cells)), miles, minutes])
    # Relative errors count, each with its absolute value: bands that stray pull no harder than others.
    expected = np.full(len(cells), np.average(fare, weights=count))
    stray = np.ones(len(cells))
    for _ in range(50):
        weight = np.sqrt(count / stray) / expected
        prices = np.linalg.lstsq(measures * weight[:, None], fare * weight, rcond=None)[0].clip(0)
        expected = measures @ prices
        stray = np.maximum(np.abs(np.log(fare / expected)), 0.01)
    return tuple(prices.tolist())


def unusual_fares(charged: DataFrame, times: float = 3.0) -> DataFrame:
    """``charged`` with ``expected_fare`` and ``unusual``: more than ``times`` the expected fare, or less than its ``times``-th part.

    ``charged`` are trips as ``charged_trips`` keeps them; every row stays, repeated ones too.
    """
    start, mile, minute = fit_tariff(charged)
    tariff = F.lit(start) + _miles() * mile + _minutes() * minute
    habit = F.percentile_approx(F.log(F.col("fare_amount") / tariff), 0.5)
    habits = charged.groupBy(*(F.col(c).alias(f"of_{c}") for c in ROUTE)).agg((habit * F.count("*") / (F.count("*") + ROUTE_TRIPS)).alias("habit"))
    same_route = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ROUTE]
    expected = charged.join(habits, same_route).select(*charged.columns, (tariff * F.exp("habit")).alias("expected_fare"))
    return expected.withColumn("unusual", F.abs(F.log(F.col("fare_amount") / F.col("expected_fare"))) > float(np.log(times)))
