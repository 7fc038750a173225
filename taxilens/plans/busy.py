"""How many taxis carry passengers at once.

Every trip is two events: one taxi more from its pickup on, one less from its drop-off on.
Events are summed by instant first, so the later steps see no more rows than there are distinct
times, however many trips begin in one second.  Within an hour a running sum gives the taxis
under way after each event.  What earlier hours leave under way is a running sum over the
hours' totals: one row an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.columns import HOUR_MICROS, hour_label, period_bounds, wall_micros
from taxilens.operators.cleaning import drop_nan_rows, filter_pickup_period
from taxilens.schema import PICKUP

DROPOFF = "tpep_dropoff_datetime"


def hourly_busy_taxis(trips: DataFrame, start=None, end=None) -> DataFrame:
    """``hour, trips, peak, mean_busy`` of every hour of the period with a trip under way.

    A trip is under way from its pickup to just before its drop-off; trips that don't end later
    than they begin are left out.  ``trips`` counts a trip in every hour that it touches,
    ``peak`` is the most trips at one instant, ``mean_busy`` their mean number over the hour.
    """
    first, last = (wall_micros(bound) for bound in period_bounds(start, end))
    kept = filter_pickup_period(drop_nan_rows(trips), start, end).where(F.col(DROPOFF) > F.col(PICKUP))
    begun = F.struct(wall_micros(PICKUP).alias("t"), F.lit(1).alias("begun"), F.lit(0).alias("ended"))
    ended = F.struct(wall_micros(DROPOFF).alias("t"), F.lit(0).alias("begun"), F.lit(1).alias("ended"))
    # The start of each hour is an instant as well, with or without an event.
    hours = trips.sparkSession.range(1).select(
        F.explode(F.sequence(F.floor(first / HOUR_MICROS), F.ceil(last / HOUR_MICROS) - 1)).alias("hour")
    )
    instants = (
        kept.select(F.inline(F.array(begun, ended)))
        .where(F.col("t") < last)
        .groupBy("t")
        .agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
        .unionByName(hours.select((F.col("hour") * HOUR_MICROS).alias("t"), F.lit(0).alias("begun"), F.lit(0).alias("ended")))
        .select("*", F.floor(F.col("t") / HOUR_MICROS).alias("hour"), (F.col("begun") - F.col("ended")).alias("change"))
    )
    so_far = Window.partitionBy("hour").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    of_hour = F.col("hour") * HOUR_MICROS
    by_hour = (
        instants.withColumn("more", F.sum("change").over(so_far))
        .groupBy("hour")
        .agg(
            F.max("more").alias("most"),
            F.sum("change").alias("change"),
            F.sum("begun").alias("begun"),
            F.sum(F.when(F.col("t") == of_hour, F.col("ended")).otherwise(0)).alias("ended_at_once"),
            F.sum(F.col("change") * (of_hour + HOUR_MICROS - F.col("t"))).alias("time"),
        )
    )
    # One row an hour from here on.
    before = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        by_hour.withColumn("before", before)
        .select(
            hour_label("hour").alias("hour"),
            (F.col("before") - F.col("ended_at_once") + F.col("begun")).alias("trips"),
            (F.col("before") + F.col("most")).alias("peak"),
            (F.col("before") + F.col("time") / HOUR_MICROS).alias("mean_busy"),
        )
        .where("trips > 0")
    )
