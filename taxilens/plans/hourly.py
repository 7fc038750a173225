"""Hourly pickup report and its parts.

Hours are labelled ``yyyy-MM-dd-HH`` (date and hour, zero-padded).  Only the first
aggregation of each plan sees trip rows; everything after it (shares, rankings,
maps, pivots) works on at most hours x zones rows, so windows and lists stay small
no matter how many trips there are.  The wide report scans and shuffles the trips
once: one aggregate at (hour, zone, payment) grain feeds the zone shares, the tip
statistics (combined exactly from per-group means and squared deviations) and the
payment ranking.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.columns import hour_key, rounded_share
from taxilens.operators.cleaning import drop_nan_rows, filter_pickup_period, prepare_pickup_trips
from taxilens.operators.ranking import rank_within
from taxilens.operators.reshape import spread_map
from taxilens.operators.zones import attach_zone_columns
from taxilens.schema import PICKUP, REPORT_ZONE_IDS


def pickup_hours(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Cleaned pickups with their hour label: ``hour, pu_location_id, payment_type, tip_amount``."""
    prepared = prepare_pickup_trips(trips, start, end)
    return prepared.select(hour_key("pickup_ts").alias("hour"), "pu_location_id", "payment_type", "tip_amount")


def hourly_trip_counts(trips: DataFrame, start=None, end=None) -> DataFrame:
    return pickup_hours(trips, start, end).groupBy("hour").agg(F.count(F.lit(1)).alias("trips"))


def hourly_zone_counts(trips: DataFrame, start=None, end=None) -> DataFrame:
    hours = pickup_hours(trips, start, end)
    return hours.groupBy("hour", "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))


def hourly_zone_balance(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Taxis hired and set free per hour and zone, with the zone's drop-offs minus pickups since midnight.

    Each trip counts once where and when it started and once where and when it ended, as recorded.
    """
    kept = filter_pickup_period(drop_nan_rows(trips), start, end)
    pickup = F.struct(hour_key(PICKUP).alias("hour"), F.col("pu_location_id").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d"))
    dropoff = F.struct(
        hour_key("tpep_dropoff_datetime").alias("hour"), F.col("do_location_id").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")
    )
    counts = (
        kept.select(F.inline(F.array(pickup, dropoff)))
        .groupBy("hour", "location_id")
        .agg(F.sum("p").alias("pickups"), F.sum("d").alias("dropoffs"))
    )
    since_midnight = Window.partitionBy("location_id", F.substring("hour", 1, 10)).orderBy("hour")
    return counts.withColumn("day_balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(since_midnight))


def hourly_tip_stats(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Mean and population standard deviation (0 for one trip) of tips per hour."""
    return (
        pickup_hours(trips, start, end)
        .groupBy("hour")
        .agg(
            F.avg("tip_amount").alias("avg_tip"),
            F.stddev_pop("tip_amount").alias("stddev_tip"),
            F.count(F.lit(1)).alias("trips"),
        )
    )


def hourly_payment_counts(trips: DataFrame, start=None, end=None) -> DataFrame:
    hours = pickup_hours(trips, start, end)
    return hours.groupBy("hour", "payment_type").agg(F.count(F.lit(1)).alias("trips"))


def preferred_payment(payment_counts: DataFrame) -> DataFrame:
    """Commonest payment type per hour from ``hour, payment_type, trips``; ties go to the lowest code.

    ``max(struct(trips, -code))`` is an ordinary hash aggregate: no per-group map
    or list is built.
    """
    best = payment_counts.groupBy("hour").agg(
        F.max(F.struct(F.col("trips"), (-F.col("payment_type")).alias("neg"))).alias("b")
    )
    return best.select("hour", (-F.col("b.neg")).alias("pref_payment"), F.col("b.trips").alias("trips"))


def hourly_preferred_payment(trips: DataFrame, start=None, end=None) -> DataFrame:
    return preferred_payment(hourly_payment_counts(trips, start, end))


def hourly_payment_ranking(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Every payment type of each hour ranked by trips, most frequent first, then lowest code."""
    counts = hourly_payment_counts(trips, start, end)
    ranked = rank_within(counts, ["hour"], [F.desc("trips"), F.asc("payment_type")])
    return ranked.select("hour", "rank", "payment_type", "trips")


def with_hour_totals(zone_counts: DataFrame) -> DataFrame:
    """Add ``hour_trips``, the hour's total over all zones, by a window on the hour."""
    return zone_counts.withColumn("hour_trips", F.sum("trips").over(Window.partitionBy("hour")))


def join_hourly_totals(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per-zone counts joined to their hour's total.

    Both sides are aggregates; adaptive execution picks the join from their real sizes.
    """
    zone_counts = hourly_zone_counts(trips, start, end)
    totals = zone_counts.groupBy("hour").agg(F.sum("trips").alias("hour_trips"))
    return zone_counts.join(totals, "hour", "inner").select("hour", "pu_location_id", "trips", "hour_trips")


def zone_shares(zone_counts: DataFrame) -> DataFrame:
    """``hour, pu_location_id, trips, hour_trips, share`` from per-zone counts."""
    return with_hour_totals(zone_counts).withColumn("share", rounded_share("trips", "hour_trips"))


def hourly_zone_share(trips: DataFrame, start=None, end=None) -> DataFrame:
    shares = zone_shares(hourly_zone_counts(trips, start, end))
    return shares.select("hour", "pu_location_id", "trips", "hour_trips", "share")


def share_map(shares: DataFrame) -> DataFrame:
    """One row per hour with a map from zone id to share, entries sorted by zone id."""
    return shares.groupBy("hour").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("pu_location_id", "share")))).alias("shares")
    )


def hourly_zone_distribution(trips: DataFrame, start=None, end=None) -> DataFrame:
    return share_map(zone_shares(hourly_zone_counts(trips, start, end)))


def hourly_zone_share_labelled(trips: DataFrame, zones: DataFrame, start=None, end=None) -> DataFrame:
    shares = zone_shares(hourly_zone_counts(trips, start, end))
    labelled = attach_zone_columns(shares, zones, "pu_location_id", {"label": "label"})
    return labelled.select("hour", "pu_location_id", "label", "share")


def borough_hourly_shares(trips: DataFrame, zones: DataFrame, start=None, end=None) -> DataFrame:
    """Each pickup borough's share of the hour; unknown ids and null boroughs form one group."""
    zone_counts = hourly_zone_counts(trips, start, end)
    with_borough = attach_zone_columns(zone_counts, zones, "pu_location_id", {"borough": "borough"})
    per_borough = with_borough.groupBy("hour", "borough").agg(F.sum("trips").alias("trips"))
    shares = with_hour_totals(per_borough).withColumn("share", rounded_share("trips", "hour_trips"))
    return shares.select("hour", "borough", "trips", "share")


def hourly_fine_stats(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per (hour, zone, payment) group, the group's count plus every hour-level figure.

    The trips are aggregated once at (hour, zone, payment) grain with a count, the
    tip mean and the tips' sum of squared deviations; that is the only shuffle of
    trip-sized data.  Everything else comes from windows over the hour, which all
    share one hash partitioning on ``hour`` (a window on (hour, zone) or (hour,
    payment) is satisfied by it), so no further exchange or join is planned:

    * ``zone_trips``/``hour_trips``/``share``: the zone's share of the hour;
    * ``avg_tip``/``stddev_tip``: combined exactly from the groups as
      ``M2 = sum(m2_g + n_g * (mean_g - mean)^2)``, the stable pairwise form of the
      population variance;
    * ``pref_payment``: the payment type with most trips, ties to the lowest code.
    """
    fine = (
        pickup_hours(trips, start, end)
        .groupBy("hour", "pu_location_id", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("tip_amount").alias("mean_g"),
            (F.var_pop("tip_amount") * F.count(F.lit(1))).alias("m2_g"),
        )
    )
    hour = Window.partitionBy("hour")
    zone = Window.partitionBy("hour", "pu_location_id")
    payment = Window.partitionBy("hour", "payment_type")
    with_totals = fine.select(
        "*",
        F.sum("n").over(zone).alias("zone_trips"),
        F.sum("n").over(hour).alias("hour_trips"),
        (F.sum(F.col("n") * F.col("mean_g")).over(hour) / F.sum("n").over(hour)).alias("avg_tip"),
        F.sum("n").over(payment).alias("payment_trips"),
    )
    return with_totals.select(
        "hour",
        "pu_location_id",
        "payment_type",
        "n",
        "zone_trips",
        "hour_trips",
        rounded_share("zone_trips", "hour_trips").alias("share"),
        "avg_tip",
        F.sqrt(
            F.sum(F.col("m2_g") + F.col("n") * (F.col("mean_g") - F.col("avg_tip")) ** 2).over(hour)
            / F.col("hour_trips")
        ).alias("stddev_tip"),
        (-F.max(F.struct(F.col("payment_trips"), (-F.col("payment_type")).alias("neg"))).over(hour)["neg"]).alias(
            "pref_payment"
        ),
    )


def join_hourly_metrics(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Zone shares, tip statistics and preferred payment in one long hourly table."""
    fine = hourly_fine_stats(trips, start, end)
    per_zone = fine.groupBy("hour", "pu_location_id").agg(
        F.first("share").alias("share"),
        F.first("avg_tip").alias("avg_tip"),
        F.first("stddev_tip").alias("stddev_tip"),
        F.first("pref_payment").alias("pref_payment"),
    )
    return per_zone.select("hour", "pu_location_id", "share", "avg_tip", "stddev_tip", "pref_payment")


def hourly_pickup_report(trips: DataFrame, start=None, end=None, zone_ids: list[int] | None = None) -> DataFrame:
    """The wide hourly report: ``hour``, ``perc_PU1`` ... ``perc_PU265``, tip statistics, preferred payment.

    A zone without trips in the hour shows 0.0; an id outside the column range counts
    in the hour's total but gets no column.  Rows are ordered by hour.
    """
    ids = zone_ids or REPORT_ZONE_IDS
    fine = hourly_fine_stats(trips, start, end)
    per_hour = fine.groupBy("hour").agg(
        F.map_from_entries(F.array_sort(F.collect_set(F.struct("pu_location_id", "share")))).alias("shares"),
        F.first("avg_tip").alias("avg_tip"),
        F.first("stddev_tip").alias("stddev_tip"),
        F.first("pref_payment").alias("pref_payment"),
    )
    # Sort the narrow rows (one map per hour); the wide projection after it is
    # row-by-row and keeps that order.
    wide = spread_map(per_hour.orderBy("hour"), "shares", ids, "perc_PU{id}")
    columns = ["hour", *[f"perc_PU{i}" for i in ids], "avg_tip", "stddev_tip", "pref_payment"]
    return wide.select(*columns)


def approx_hourly_tip_median(trips: DataFrame, accuracy: int = 1_000, start=None, end=None) -> DataFrame:
    """Approximate median tip per hour, rank error at most ``n / accuracy``."""
    return (
        pickup_hours(trips, start, end)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("tip_amount", 0.5, accuracy).alias("tip_median"),
        )
    )


def approx_hourly_distinct_zones(trips: DataFrame, rsd: float = 0.02, start=None, end=None) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup zones per hour, capped by the trip count."""
    stats = (
        pickup_hours(trips, start, end)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct("pu_location_id", rsd).alias("d"),
        )
    )
    return stats.select("hour", "trips", F.least("d", "trips").alias("distinct_zones"))
