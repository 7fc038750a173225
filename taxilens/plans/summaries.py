"""Small stored summaries that answer questions about trips without reading the trips again.

Both kinds are sketches that Spark builds in one pass and that can be merged later: quantile
sketches of fares and tips for each day and zone, and samples by hash of each monthly file's
rows.  Their size is bounded, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.columns import period_bounds
from taxilens.operators.cleaning import drop_nan_rows
from taxilens.plans.quality import row_digest
from taxilens.schema import PICKUP

#: Items that a quantile sketch keeps on its widest level; ranks are then off by about half a percent of all trips.
QUANTILE_ITEMS = 800
#: A file's sketch keeps 2^16 row hashes; overlaps are off by less than 1 % of both files' rows.
LOG_ROW_HASHES = 16


def daily_fare_summaries(trips: DataFrame) -> DataFrame:
    """``day, do_location_id, trips, fares, tips``: one row for each pickup day and drop-off zone.

    ``fares`` and ``tips`` are quantile sketches.  Trips with a NaN, or without fare or tip, are
    left out.  Summaries of several files can be kept side by side: a day then has several rows.
    """
    kept = drop_nan_rows(trips).where(F.col("fare_amount").isNotNull() & F.col("tip_amount").isNotNull())
    return kept.groupBy(F.to_date(PICKUP).alias("day"), "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.kll_sketch_agg_double("fare_amount", QUANTILE_ITEMS).alias("fares"),
        F.kll_sketch_agg_double("tip_amount", QUANTILE_ITEMS).alias("tips"),
    )


def fare_quantiles(summaries: DataFrame, start=None, end=None) -> DataFrame:
    """Trips, median and 90th percentile of fares and tips per drop-off zone, from stored summaries.

    ``start`` and ``end`` are midnights; days from ``start`` to before ``end`` count.
    """
    first, last = period_bounds(start, end)
    days = summaries.where((F.col("day") >= F.to_date(first)) & (F.col("day") < F.to_date(last)))
    merged = days.groupBy("do_location_id").agg(
        F.sum("trips").alias("trips"),
        F.kll_merge_agg_double("fares", QUANTILE_ITEMS).alias("fare"),
        F.kll_merge_agg_double("tips", QUANTILE_ITEMS).alias("tip"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_double(measure, F.lit(rank)).alias(f"{measure}_p{round(100 * rank)}")
        for measure in ("fare", "tip")
        for rank in (0.5, 0.9)
    ]
    return merged.select("do_location_id", "trips", *quantiles)


def file_summaries(trips: DataFrame) -> DataFrame:
    """``source_file, distinct_rows, rows_seen``: a sketch of the distinct rows of each monthly file.

    Rows are the same if all columns but the file's name agree, NaN with NaN and null with null.
    """
    digest, _ = row_digest(trips.drop("source_file"))
    rows = trips.select("source_file", digest)
    seen = rows.groupBy("source_file").agg(F.theta_sketch_agg("digest_a", LOG_ROW_HASHES).alias("rows_seen"))
    return seen.select("source_file", F.theta_sketch_estimate("rows_seen").alias("distinct_rows"), "rows_seen")


def file_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated number of rows that each two monthly files share, from their stored summaries.

    One row for every pair of files, also if they share nothing: months delivered twice, or
    filed under a neighbouring month as well, stand out before they are counted twice.
    """
    first = summaries.select(F.col("source_file").alias("first_file"), F.col("rows_seen").alias("first_rows"))
    second = summaries.select(F.col("source_file").alias("second_file"), F.col("rows_seen").alias("second_rows"))
    shared = F.theta_sketch_estimate(F.theta_intersection("first_rows", "second_rows"))
    return first.join(second, F.col("first_file") < F.col("second_file")).select("first_file", "second_file", shared.alias("shared_rows"))
