"""Daily destination report and its parts.

Days are pickup dates ``yyyy-MM-dd`` (the pickup, not the drop-off, decides the
day).  Trips are aggregated once per (day, zone) with map-side partial
aggregation, which also absorbs hot zones before the shuffle; ranking, top-k,
labels and the wide pivot then run on at most days x zones rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.columns import day_key
from taxilens.operators.cleaning import drop_nan_rows, filter_pickup_period, prepare_dropoff_trips, prepare_pickup_trips
from taxilens.operators.ranking import global_position, rank_within
from taxilens.operators.reshape import spread_ranked_groups
from taxilens.operators.zones import attach_zone_columns
from taxilens.schema import PICKUP, TOP_DESTINATIONS

def busiest_first() -> list:
    """Ranking order: most trips first, then the lower zone id."""
    return [F.desc("trips"), F.asc("do_location_id")]


def dropoff_days(trips: DataFrame, start=None, end=None) -> DataFrame:
    prepared = prepare_dropoff_trips(trips, start, end)
    return prepared.select(day_key("pickup_ts").alias("day"), "do_location_id", "passenger_count", "fare_amount")


def daily_destination_stats(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Trips, mean passengers, fare mean and population deviation per day and drop-off zone."""
    return (
        dropoff_days(trips, start, end)
        .groupBy("day", "do_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("passenger_count").alias("avg_pax"),
            F.avg("fare_amount").alias("avg_fare"),
            F.stddev_pop("fare_amount").alias("stddev_fare"),
        )
    )


def daily_trip_counts(trips: DataFrame, start=None, end=None) -> DataFrame:
    return dropoff_days(trips, start, end).groupBy("day", "do_location_id").agg(F.count(F.lit(1)).alias("trips"))


def daily_destination_ranking(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Every drop-off zone of each day, busiest first; equal counts by lower id."""
    ranked = rank_within(daily_trip_counts(trips, start, end), ["day"], busiest_first())
    return ranked.select("day", "rank", "do_location_id", "trips")


def daily_top_destinations(trips: DataFrame, zones: DataFrame, k: int = TOP_DESTINATIONS, start=None, end=None) -> DataFrame:
    """The ``k`` busiest drop-off zones per day with label and statistics, long form."""
    top = rank_within(daily_destination_stats(trips, start, end), ["day"], busiest_first(), k=k)
    labelled = attach_zone_columns(top, zones, "do_location_id", {"label": "label"})
    return labelled.select("day", "rank", "do_location_id", "label", "trips", "avg_pax", "avg_fare", "stddev_fare")


def daily_destination_report(trips: DataFrame, zones: DataFrame, k: int = TOP_DESTINATIONS, start=None, end=None) -> DataFrame:
    """One row per day: ``k`` groups ``DO{i}, avg_pax_DO{i}, avg_fare_DO{i}, stddev_fare_DO{i}``.

    Group ``i`` holds the zone of rank ``i + 1``; its label is null for an id the
    lookup lacks, and groups beyond the day's zone count are null.  Ordered by day.
    """
    long_form = daily_top_destinations(trips, zones, k, start, end)
    wide = spread_ranked_groups(
        long_form,
        "day",
        "rank",
        k,
        [
            ("label", "DO{i}"),
            ("avg_pax", "avg_pax_DO{i}"),
            ("avg_fare", "avg_fare_DO{i}"),
            ("stddev_fare", "stddev_fare_DO{i}"),
        ],
    )
    columns = ["day"]
    for i in range(k):
        columns += [f"DO{i}", f"avg_pax_DO{i}", f"avg_fare_DO{i}", f"stddev_fare_DO{i}"]
    return wide.select(*columns).orderBy("day")


def sort_by_trip_count(trips: DataFrame, start=None, end=None) -> DataFrame:
    """All (day, zone) groups in one order: trips descending, then day, then zone; numbered 1..n."""
    counts = daily_trip_counts(trips, start, end)
    ordered = global_position(counts, [F.desc("trips"), F.asc("day"), F.asc("do_location_id")])
    return ordered.select("day", "do_location_id", "trips", "position")


def daily_top_pickups(trips: DataFrame, zones: DataFrame, k: int = 5, start=None, end=None) -> DataFrame:
    """The ``k`` busiest pickup zones per day with label, trips and mean tip."""
    prepared = prepare_pickup_trips(trips, start, end)
    stats = (
        prepared.select(day_key("pickup_ts").alias("day"), "pu_location_id", "tip_amount")
        .groupBy("day", "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("avg_tip"))
    )
    top = rank_within(stats, ["day"], [F.desc("trips"), F.asc("pu_location_id")], k=k)
    labelled = attach_zone_columns(top, zones, "pu_location_id", {"label": "label"})
    return labelled.select("day", "rank", "pu_location_id", "label", "trips", "avg_tip")


def daily_zone_flows(trips: DataFrame, zones: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The ``k`` busiest pickup-to-drop-off pairs per day, with both labels."""
    kept = filter_pickup_period(drop_nan_rows(trips), start, end)
    pairs = (
        kept.select(day_key(PICKUP).alias("day"), "pu_location_id", "do_location_id")
        .groupBy("day", "pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = rank_within(pairs, ["day"], [F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id")], k=k)
    labelled = attach_zone_columns(top, zones, "pu_location_id", {"label": "pu_label"})
    labelled = attach_zone_columns(labelled, zones, "do_location_id", {"label": "do_label"})
    return labelled.select("day", "rank", "pu_location_id", "do_location_id", "trips", "pu_label", "do_label")


def approx_daily_fare_quantiles(trips: DataFrame, accuracy: int = 1_000, start=None, end=None) -> DataFrame:
    """Approximate fare median and 90th percentile per day and zone (rank error ``n/accuracy``)."""
    return (
        dropoff_days(trips, start, end)
        .groupBy("day", "do_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("day", "do_location_id", "trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90"))
    )


def approx_daily_top_destinations(trips: DataFrame, k: int = 5, start=None, end=None) -> DataFrame:
    """The ``k`` busiest drop-off zones per day from per-(day, zone) counters.

    Each task keeps one counter per (day, zone) it meets and merges them before the
    shuffle, so memory is bounded by days x zones, not by trips, and the counts are
    exact (well inside the allowed 1% of a day's trips).
    """
    counts = daily_trip_counts(trips, start, end)
    top = rank_within(counts, ["day"], busiest_first(), k=k)
    return top.select("day", "rank", "do_location_id", "trips")
