"""Monthly tip reports over card trips.

The tip ratio is ``tip / (total - tolls)``, a fraction; a month's figure is the
mean of the ratios (not a ratio of sums).  The DataFrame report leaves trips with
a zero denominator out entirely; the SQL report counts them but leaves them out of
the mean.  Months are labelled ``yyyy-M`` without padding and ordered by date,
not by label text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions.columns import month_key, tip_ratio
from taxilens.operators.cleaning import drop_nan_rows, filter_card_payments, filter_pickup_period, prepare_tip_trips, present
from taxilens.operators.zones import attach_zone_columns
from taxilens.schema import CARD_PAYMENT, PICKUP, TIP_MEASURES

REPORT_COLUMNS = ["month", "tip_percentage", "trips_number"]


def _month_parts(ts: str = "pickup_ts") -> list:
    return [F.year(ts).alias("__y"), F.month(ts).alias("__m")]


def _label() -> F.Column:
    return F.concat_ws("-", F.col("__y").cast("string"), F.col("__m").cast("string")).alias("month")


def monthly_tip_stats(tip_trips: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean tip ratio and count per month (and ``by`` columns) of prepared tip trips.

    Trips with a zero denominator are dropped before both the mean and the count.
    """
    by = list(by or [])
    rated = tip_trips.select(*_month_parts(), *by, tip_ratio().alias("ratio")).where(F.col("ratio").isNotNull())
    stats = rated.groupBy("__y", "__m", *by).agg(
        F.avg("ratio").alias("tip_percentage"), F.count(F.lit(1)).alias("trips_number")
    )
    return stats.orderBy("__y", "__m", *by).select(_label(), *by, "tip_percentage", "trips_number")


def monthly_tip_report(trips: DataFrame, start=None, end=None, payment: int = CARD_PAYMENT) -> DataFrame:
    """Monthly mean tip ratio and trip count of cleaned card trips, ordered by month."""
    return monthly_tip_stats(prepare_tip_trips(trips, start, end, payment))


def monthly_tip_sums(trips: DataFrame, start=None, end=None) -> DataFrame:
    """What each monthly file adds to the card report: ``source_file, year, month, ratio_sum, trips_number``.

    Rows of different files can be added up, so the figures after any number of files follow
    from these few rows without reading a trip again.
    """
    kept = drop_nan_rows(trips).where(present(trips, TIP_MEASURES))
    kept = filter_card_payments(filter_pickup_period(kept, start, end))
    rated = kept.select("source_file", F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"), tip_ratio().alias("ratio"))
    return (
        rated.where(F.col("ratio").isNotNull())
        .groupBy("source_file", "year", "month")
        .agg(F.sum("ratio").alias("ratio_sum"), F.count(F.lit(1)).alias("trips_number"))
    )


def tip_figure_revisions(sums: DataFrame) -> DataFrame:
    """How each file changes the monthly tip figures, when files arrive in the order of their names.

    ``sums`` comes from :func:`monthly_tip_sums`.  A month has a row for each file that brings
    trips of it: its figures after that file and, unless it is the month's first, before.
    """
    arrivals = Window.partitionBy("year", "month").orderBy("source_file")
    so_far = arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = sums.select(
        "source_file", "year", "month",
        F.sum("trips_number").over(so_far).alias("trips_number"),
        (F.sum("ratio_sum").over(so_far) / F.sum("trips_number").over(so_far)).alias("tip_percentage"),
    )
    return (
        figures.withColumns({f"previous_{name}": F.lag(name).over(arrivals) for name in ("trips_number", "tip_percentage")})
        .orderBy("source_file", "year", "month")
        .select(
            "source_file", F.concat_ws("-", "year", "month").alias("month"),
            "trips_number", "tip_percentage", "previous_trips_number", "previous_tip_percentage",
        )
    )


def monthly_tip_report_by_payment(trips: DataFrame, start=None, end=None) -> DataFrame:
    """The monthly report for every payment type; its type-1 rows equal the card report."""
    return monthly_tip_stats(prepare_tip_trips(trips, start, end, payment=None), by=["payment_type"])


# The view the SQL report reads: cleaned card trips, the month label in place of the
# pickup time, every column nullable.
TIP_VIEW = "query1"
TIP_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.StringType(), True),
        T.StructField("payment_type", T.LongType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("tolls_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
    ]
)

# The monthly report in Spark SQL.  A zero denominator gives a null ratio, which
# the mean skips but count(*) still counts.
MONTHLY_TIP_SQL = """
SELECT tpep_pickup_datetime AS month,
       avg(try_divide(tip_amount, total_amount - tolls_amount)) AS tip_percentage,
       count(*) AS trips_number
FROM query1
GROUP BY tpep_pickup_datetime
ORDER BY CAST(substring_index(tpep_pickup_datetime, '-', 1) AS INT),
         CAST(substring_index(tpep_pickup_datetime, '-', -1) AS INT)
"""


def tip_trips_view(trips: DataFrame, start=None, end=None, view_name: str = TIP_VIEW) -> DataFrame:
    """Cleaned card trips under the declared view schema, registered as a temp view."""
    prepared = prepare_tip_trips(trips, start, end)
    rows = prepared.select(
        month_key("pickup_ts").alias("tpep_pickup_datetime"), "payment_type", "tip_amount", "tolls_amount", "total_amount"
    ).to(TIP_VIEW_SCHEMA)
    rows.createOrReplaceTempView(view_name)
    return rows


def monthly_tip_report_sql(trips: DataFrame, start=None, end=None) -> DataFrame:
    """The monthly report answered by a SQL statement over the ``query1`` view."""
    view = tip_trips_view(trips, start, end)
    return view.sparkSession.sql(MONTHLY_TIP_SQL)


def monthly_report_reconciliation(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per month: the DataFrame count, the SQL count and the zero-denominator trips between them."""
    prepared = prepare_tip_trips(trips, start, end).select(*_month_parts(), tip_ratio().alias("ratio"))
    stats = prepared.groupBy("__y", "__m").agg(
        F.count("ratio").alias("trips_number"),
        F.count(F.lit(1)).alias("trips_number_sql"),
        F.count_if(F.col("ratio").isNull()).alias("undefined_ratio_trips"),
    )
    return stats.orderBy("__y", "__m").select(_label(), "trips_number", "trips_number_sql", "undefined_ratio_trips")


def monthly_tip_by_pickup_borough(trips: DataFrame, zones: DataFrame, start=None, end=None) -> DataFrame:
    """The card report split by pickup borough; unknown ids and null boroughs form one group.

    Trips are first reduced to (month, pickup zone) sums, so the borough lookup joins
    a few thousand rows instead of every trip.
    """
    kept = drop_nan_rows(trips).where(present(trips, TIP_MEASURES))
    kept = filter_pickup_period(kept, start, end).where(F.col("payment_type") == CARD_PAYMENT)
    rated = kept.select(
        F.col(PICKUP).alias("pickup_ts"), "pu_location_id", "tip_amount", "tolls_amount", "total_amount"
    ).select(*_month_parts(), "pu_location_id", tip_ratio().alias("ratio"))
    per_zone = (
        rated.where(F.col("ratio").isNotNull())
        .groupBy("__y", "__m", "pu_location_id")
        .agg(F.sum("ratio").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    labelled = attach_zone_columns(per_zone, zones, "pu_location_id", {"borough": "borough"})
    stats = labelled.groupBy("__y", "__m", "borough").agg(
        (F.sum("s") / F.sum("n")).alias("tip_percentage"), F.sum("n").alias("trips_number")
    )
    return stats.orderBy("__y", "__m", "borough").select(_label(), "borough", "tip_percentage", "trips_number")


def zone_monthly_summary(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per month and pickup zone: cleaned trips, card trips and the card trips' mean ratio."""
    kept = drop_nan_rows(trips).where(F.col("payment_type").isNotNull())
    kept = filter_pickup_period(kept, start, end)
    card = F.col("payment_type") == CARD_PAYMENT
    rows = kept.select(
        F.year(PICKUP).alias("__y"),
        F.month(PICKUP).alias("__m"),
        "pu_location_id",
        card.alias("card"),
        F.when(card, tip_ratio()).alias("ratio"),
    )
    stats = rows.groupBy("__y", "__m", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if("card").alias("card_trips"),
        F.avg("ratio").alias("tip_percentage"),
    )
    return stats.orderBy("__y", "__m", "pu_location_id").select(
        _label(), "pu_location_id", "trips", "card_trips", "tip_percentage"
    )


def sampled_monthly_tip_report(
    trips: DataFrame, fraction: float = 0.1, seed: int = 7, start=None, end=None
) -> DataFrame:
    """The card report estimated from a random sample of trip rows.

    A trip is kept with probability ``fraction``, by a hash of the seed and its ``row_id``
    (see ``scan_trips``), so the same files and seed give the same sample however they are
    split; without that column, by a hash of the whole row.  Counts are scaled back by ``1/fraction``.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    row = ["row_id"] if "row_id" in trips.columns else trips.columns
    chosen = F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(1_000_000)) < int(fraction * 1_000_000)
    stats = monthly_tip_stats(prepare_tip_trips(trips.where(chosen), start, end))
    return stats.select(
        "month", "tip_percentage", F.round(F.col("trips_number") / F.lit(fraction)).cast("bigint").alias("trips_number")
    )


def approx_monthly_tip_ratio_quantiles(trips: DataFrame, accuracy: int = 10_000, start=None, end=None) -> DataFrame:
    """Quartiles and 99th percentile of the card tip ratio per month (rank error ``n/accuracy``)."""
    prepared = prepare_tip_trips(trips, start, end)
    rated = prepared.select(*_month_parts(), tip_ratio().alias("ratio")).where(F.col("ratio").isNotNull())
    stats = rated.groupBy("__y", "__m").agg(
        F.count(F.lit(1)).alias("trips_number"),
        F.percentile_approx("ratio", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"),
    )
    return stats.orderBy("__y", "__m").select(
        _label(),
        "trips_number",
        F.col("q")[0].alias("ratio_p25"),
        F.col("q")[1].alias("ratio_p50"),
        F.col("q")[2].alias("ratio_p75"),
        F.col("q")[3].alias("ratio_p99"),
    )

