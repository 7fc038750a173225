"""Trips that were sent twice with slightly different times or amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.columns import wall_micros

ROUTE = ["vendor_id", "pu_location_id", "do_location_id"]


def near_repeated_trips(trips: DataFrame, seconds: int = 60, cents: int = 100) -> DataFrame:
    """Pairs of trips of one vendor and route whose times and totals nearly agree.

    Pickups and drop-offs may each differ by ``seconds``, totals by ``cents``.  Rows without a
    total are left out; rows that agree in vendor, route, times and total count as one trip.
    The first trip of a pair has the earlier pickup, then drop-off, then the smaller total.

    Trips meet by route and by a time slot as long as the greatest difference, so a pair lies in
    one slot or in two neighbouring ones.  A busy zone's trips are spread over all slots.
    """
    width = seconds * 1_000_000
    rows = trips.where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount")).select(
        *ROUTE,
        F.col("tpep_pickup_datetime").alias("pickup"),
        F.col("tpep_dropoff_datetime").alias("dropoff"),
        F.round(F.col("total_amount") * 100).cast("bigint").alias("total_cents"),
    )
    once = rows.distinct().withColumns(
        {"began": wall_micros("pickup"), "ended": wall_micros("dropoff"), "slot": F.floor(wall_micros("pickup") / width)}
    )
    measures = ["pickup", "dropoff", "total_cents", "began", "ended"]
    first = once.select(*ROUTE, F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"), *(F.col(m).alias(f"first_{m}") for m in measures))
    second = once.select(*ROUTE, "slot", *(F.col(m).alias(f"second_{m}") for m in measures))

    def order(side: str) -> F.Column:
        return F.struct(*(F.col(f"{side}_{m}").alias(m) for m in ("began", "ended", "total_cents")))

    def near(measure: str, most: int) -> F.Column:
        return F.abs(F.col(f"second_{measure}") - F.col(f"first_{measure}")) <= most

    return (
        first.join(second, [*ROUTE, "slot"])
        .where((order("first") < order("second")) & near("began", width) & near("ended", width) & near("total_cents", cents))
        .select(*ROUTE, *(f"{side}_{m}" for side in ("first", "second") for m in measures[:3]))
    )
