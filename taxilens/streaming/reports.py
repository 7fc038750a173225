"""Streaming jobs: running reports, stream ingestion and quarantine.

Each function takes a streaming DataFrame of trips (or lines) and the folders for
its result and checkpoint, starts the query and returns it.  The per-row cleaning
is the same code as in the batch reports; only the aggregation is stateful.  No
watermark is set unless asked for, so late rows for old periods still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilens.functions.columns import day_key, hour_key, tip_ratio
from taxilens.operators.cleaning import (
    prepare_dropoff_trips,
    prepare_pickup_trips,
    prepare_tip_trips,
    tag_quarantine,
)
from taxilens.operators.ranking import rank_within
from taxilens.operators.zones import attach_zone_columns
from taxilens.plans.daily import busiest_first
from taxilens.plans.hourly import pickup_hours, preferred_payment
from taxilens.plans.quality import DEFECTS, defect_flags, row_digest
from taxilens.sources.lines import classify_trip_lines, split_for_writing
from taxilens.streaming.runner import append_batch, overwrite_table, start


def monthly_tip_stats(trips: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running monthly card tip report (zero denominators dropped)."""
    rated = prepare_tip_trips(trips).select(
        F.year("pickup_ts").alias("__y"), F.month("pickup_ts").alias("__m"), tip_ratio().alias("ratio")
    )
    state = rated.where(F.col("ratio").isNotNull()).groupBy("__y", "__m").agg(
        F.avg("ratio").alias("tip_percentage"), F.count(F.lit(1)).alias("trips_number")
    )

    def finish(batch: DataFrame) -> DataFrame:
        label = F.concat_ws("-", F.col("__y").cast("string"), F.col("__m").cast("string"))
        return batch.orderBy("__y", "__m").select(label.alias("month"), "tip_percentage", "trips_number")

    return start(state, overwrite_table(out, finish), checkpoint, "complete", once)


def hourly_zone_counts(trips: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    state = pickup_hours(trips).groupBy("hour", "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    return start(state, overwrite_table(out), checkpoint, "complete", once)


def hourly_tip_stats(trips: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    state = pickup_hours(trips).groupBy("hour").agg(
        F.avg("tip_amount").alias("avg_tip"),
        F.stddev_pop("tip_amount").alias("stddev_tip"),
        F.count(F.lit(1)).alias("trips"),
    )
    return start(state, overwrite_table(out), checkpoint, "complete", once)


def hourly_preferred_payment(trips: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running per-(hour, payment) counts; each batch republishes the commonest type per hour."""
    state = pickup_hours(trips).groupBy("hour", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return start(state, overwrite_table(out, preferred_payment), checkpoint, "complete", once)


def daily_top_destinations(trips: DataFrame, zones: DataFrame, out: str, checkpoint: str, k: int = 5, once: bool = True) -> StreamingQuery:
    """Running per-(day, zone) statistics; each batch republishes the top ``k`` with labels."""
    days = prepare_dropoff_trips(trips).select(
        day_key("pickup_ts").alias("day"), "do_location_id", "passenger_count", "fare_amount"
    )
    state = days.groupBy("day", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("passenger_count").alias("avg_pax"),
        F.avg("fare_amount").alias("avg_fare"),
        F.stddev_pop("fare_amount").alias("stddev_fare"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        top = rank_within(batch, ["day"], busiest_first(), k=k)
        labelled = attach_zone_columns(top, zones, "do_location_id", {"label": "label"})
        return labelled.select("day", "rank", "do_location_id", "label", "trips", "avg_pax", "avg_fare", "stddev_fare")

    return start(state, overwrite_table(out, finish), checkpoint, "complete", once)


def quarantine_trips(trips: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Tag each arriving row; clean rows and quarantined rows land in two partitions of ``out``."""
    tagged = tag_quarantine(trips).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, out, ["status"])

    return start(tagged, write, checkpoint, "append", once)


def ingest_trip_lines(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Parse arriving lines; typed rows and rejected lines land in two partitions of ``out``.

    Read them with ``sources.lines.read_parsed`` and ``read_rejected``.
    """
    split = split_for_writing(classify_trip_lines(lines))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, out, ["status"])

    return start(split, write, checkpoint, "append", once)


def trip_quality_counts(
    trips: DataFrame, counts_out: str, distinct_out: str, checkpoint: str, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running per-file defect counts, as two queries over the same stream.

    One keeps the defect counts per file (state: one row per file).  The other
    drops rows already seen (state: a 128-bit digest of each) and counts distinct rows per
    file, so ``repeated_rows = rows - distinct rows`` compares each row with all
    earlier rows of its file.  ``read_quality_counts`` joins the two tables.
    """
    flags = trips.select("source_file", *defect_flags(trips))
    counts = flags.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(d)).alias(d) for d in DEFECTS],
    )
    seen = trips.select("source_file", *row_digest(trips)).dropDuplicates()
    distinct = seen.groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    q1 = start(counts, overwrite_table(counts_out), f"{checkpoint}/counts", "complete", once)
    q2 = start(distinct, overwrite_table(distinct_out), f"{checkpoint}/distinct", "complete", once)
    return q1, q2


def read_quality_counts(spark: SparkSession, counts_out: str, distinct_out: str) -> DataFrame:
    counts = spark.read.parquet(counts_out)
    distinct = spark.read.parquet(distinct_out)
    joined = counts.join(distinct, "source_file", "left")
    repeated = (F.col("rows") - F.coalesce(F.col("distinct_rows"), F.col("rows"))).alias("repeated_rows")
    return joined.select("source_file", "rows", *DEFECTS, repeated).orderBy("source_file")


def hourly_zone_counts_watermarked(
    trips: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours", once: bool = True
) -> StreamingQuery:
    """Hourly pickup zone counts that close an hour once the watermark passes it.

    The event time is the pickup wall clock read as UTC, truncated to its hour, so
    hours follow the stored local time whatever the session zone.  Rows later than
    ``lateness`` behind the newest pickup seen are dropped; each closed hour is
    appended once.
    """
    ts = F.col("pickup_ts")
    event_hour = F.make_timestamp_ltz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0), F.lit("UTC"))
    hours = prepare_pickup_trips(trips).select(
        event_hour.alias("__event_hour"), hour_key("pickup_ts").alias("hour"), "pu_location_id"
    )
    counted = (
        hours.withWatermark("__event_hour", lateness)
        .groupBy("__event_hour", "hour", "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("hour", "pu_location_id", "trips")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, out)

    return start(counted, write, checkpoint, "append", once)

