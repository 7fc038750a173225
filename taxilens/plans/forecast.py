"""Hourly demand of every zone in the coming week, from the trips so far.

A zone's expected pickups in an hour of the week are its mean demand times the city's profile
over the week.  Busy zones deviate from that profile in their own way, and rare ones only
seem to.  How far zones deviate beyond chance is estimated from all of them; a zone's own
record then corrects the city's profile as far as it has evidence (a gamma-Poisson model).

Trips are aggregated once, by zone and hour of the week.  A week holds each such hour once, so
the same few rows also carry what happened in the week that is forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.columns import HOUR_MICROS, hour_label, period_bounds, wall_micros
from taxilens.operators.cleaning import prepare_pickup_trips

WEEK = 168


def zone_demand_forecast(trips: DataFrame, forecast_start: str, start=None, end=None) -> DataFrame:
    """``hour, pu_location_id, trips, forecast`` for the seven days from ``forecast_start``.

    ``forecast_start`` is a full hour within the period.  Zones without a trip before it are
    left out.  ``trips`` is what happened, as far as the trips tell; it doesn't enter ``forecast``.
    """
    begin, _ = period_bounds(start, end)
    # First hour of the record and of the forecast, in hours since 1970-01-01 00:00.
    first = F.ceil(wall_micros(begin) / HOUR_MICROS)
    now = F.floor(wall_micros(period_bounds(forecast_start, end)[0]) / HOUR_MICROS)

    # Hours count from the forecast's first one; those of the record are negative.
    hour = F.floor(wall_micros("pickup_ts") / HOUR_MICROS) - now
    pickups = prepare_pickup_trips(trips, start, end).select("pu_location_id", hour.alias("hour")).where(F.col("hour") < WEEK)
    cells = pickups.groupBy("pu_location_id", F.pmod("hour", F.lit(WEEK)).alias("at")).agg(
        F.count_if(F.col("hour") < 0).alias("seen"), F.count_if(F.col("hour") >= 0).alias("trips")
    )

    # Every zone with every hour of the week: 168 rows a zone from here on.
    by_hour = F.map_from_entries(F.collect_list(F.struct("at", F.struct("seen", "trips").alias("cell"))))
    grid = (
        cells.groupBy("pu_location_id")
        .agg(by_hour.alias("cells"), F.sum("seen").alias("zone_seen"))
        .where("zone_seen > 0")
        .select("pu_location_id", "zone_seen", "cells", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("at"))
        .withColumn("cell", F.try_element_at("cells", F.col("at").cast("bigint")))
        .select(
            "pu_location_id", "zone_seen", "at",
            F.coalesce("cell.seen", F.lit(0)).alias("seen"), F.coalesce("cell.trips", F.lit(0)).alias("trips"),
            # How often the record holds this hour of the week.
            F.floor((now - first + F.col("at")) / WEEK).alias("weeks"),
        )
    )
    city, everything = Window.partitionBy("at"), Window.partitionBy(F.lit(0))
    hours = now - first
    # The city's demand in this hour of the week against its mean hour; one mean week counts as seen before the record.
    profile = (F.sum("seen").over(city) / F.col("all_seen") * hours + 1) / (F.col("weeks") + 1)
    expected = F.col("zone_seen") / hours * F.col("profile")
    rated = (
        grid.withColumn("all_seen", F.sum("seen").over(everything))
        .withColumn("profile", profile)
        .withColumn("expected", expected * F.col("weeks"))
        .withColumn(
            "spread",  # the variance of the zones' own factors: what exceeds chance
            F.greatest(
                F.sum((F.col("seen") - F.col("expected")) ** 2 - F.col("expected")).over(everything)
                / F.sum(F.col("expected") ** 2).over(everything),
                F.lit(0.0),
            ),
        )
    )
    factor = (1 + F.col("spread") * F.col("seen")) / (1 + F.col("spread") * F.col("expected"))
    return rated.select(
        hour_label(now + F.col("at")).alias("hour"), "pu_location_id", "trips", (expected * factor).alias("forecast")
    )
