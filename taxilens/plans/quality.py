"""Data-quality reports over trip rows.

Two rows are "the same" when all their columns are equal, NaN equal to NaN and
null equal to null; Spark's grouping has exactly these semantics, so finding the
repeated rows themselves is a ``groupBy`` over every column.  The quality summary
only counts them: it groups by a 128-bit digest of the row and its defects, so its one
shuffle carries a few numbers per distinct row instead of all columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions.columns import (
    day_key,
    floating_columns,
    hour_key,
    month_key,
    padded_month_key,
    pickup_in_period,
    tip_denominator,
    tip_ratio,
)
from taxilens.operators.cleaning import blank_row, nan_row, quarantined_rows, tag_quarantine
from taxilens.schema import PICKUP
from taxilens.sinks.partitions import write_partitions

#: A task compares about so many whole rows.  Any number gives the same result.
ROWS_A_TASK = 500_000

AMOUNT_COLUMNS = ["payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]


def defect_flags(trips: DataFrame, start=None, end=None) -> list[Column]:
    """One boolean column per defect the report cleanings act on."""
    nan = nan_row(trips)
    return [
        nan.alias("nan_rows"),
        (nan & blank_row(trips)).alias("nan_rows_exempt"),
        F.col("passenger_count").isNull().alias("null_passenger"),
        reduce(lambda a, b: a | b, [F.col(c).isNull() for c in AMOUNT_COLUMNS]).alias("null_amount"),
        (~F.coalesce(pickup_in_period(start, end), F.lit(False))).alias("out_of_period"),
        F.coalesce(F.col("fare_amount") < 0, F.lit(False)).alias("negative_fare"),
        F.coalesce(tip_denominator() == 0, F.lit(False)).alias("zero_denominator"),
    ]


DEFECTS = ["nan_rows", "nan_rows_exempt", "null_passenger", "null_amount", "out_of_period", "negative_fare", "zero_denominator"]


def row_digest(trips: DataFrame) -> list[Column]:
    """Two 64-bit hashes that are equal for equal rows (NaN as NaN, null as null, -0.0 as 0.0)."""
    floating = set(floating_columns(trips))
    # Hashing skips nulls, so their places are hashed as a text of their own.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in trips.columns])
    values = [F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)) if c in floating else F.col(c) for c in trips.columns]
    return [F.xxhash64(nulls, *values).alias("digest_a"), F.xxhash64(*reversed(values), nulls).alias("digest_b")]


def summarize_defects(distinct_rows: DataFrame) -> DataFrame:
    """Per-file totals from ``source_file, copies`` and the defect flags of distinct rows."""
    sums = [F.sum(F.when(F.col(d), F.col("copies")).otherwise(0)).cast("bigint").alias(d) for d in DEFECTS]
    totals = distinct_rows.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        *sums,
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    return totals.select("source_file", "rows", *DEFECTS, "repeated_rows").orderBy("source_file")


def trip_quality_summary(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Per monthly file: rows, each defect's count, and repeated rows (rows minus distinct rows)."""
    flagged = trips.select("source_file", *row_digest(trips), *defect_flags(trips, start, end))
    return summarize_defects(flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("copies")))


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Each distinct row that occurs at least twice, with its number of copies.

    Most rows occur once, so counting before the shuffle would only hold whole file parts in
    memory.  Rows are dealt by their digest first, to more tasks for more rows, and counted
    where equal ones meet.
    """
    columns = list(trips.columns)
    tasks = max(trips.sparkSession.sparkContext.defaultParallelism, -(-trips.count() // ROWS_A_TASK))
    dealt = trips.select("*", row_digest(trips)[0]).repartition(tasks, "digest_a")
    counted = dealt.groupBy("digest_a", *columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(*columns, "copies")


def approx_distinct_trip_rows(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct rows per file, capped by rows."""
    row = F.struct(*[F.col(c) for c in trips.columns])
    stats = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(row, rsd).alias("d")
    )
    return stats.select("source_file", "rows", F.least("d", "rows").alias("distinct_rows")).orderBy("source_file")


def misfiled_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from the month in their file's name."""
    rows = trips.select(
        "source_file",
        F.regexp_extract("source_file", r"(\d{4}-\d{2})$", 1).alias("file_month"),
        padded_month_key(PICKUP).alias("pickup_month"),
        F.col(PICKUP).alias("ts"),
    )
    off = rows.where(~F.col("pickup_month").eqNullSafe(F.col("file_month")))
    return (
        off.groupBy("source_file", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"), F.min("ts").alias("earliest"), F.max("ts").alias("latest"))
        .orderBy("source_file", "pickup_month")
    )


def zone_reference_check(trips: DataFrame, zone_rows: DataFrame) -> DataFrame:
    """Zone ids used by trips but missing from the lookup, or listed more than once.

    ``zone_rows`` is the raw lookup (before de-duplication).  Trip usage is counted
    in one pass: each trip contributes its pickup id and its drop-off id.
    """
    usage = (
        trips.select(F.expr("stack(2, pu_location_id, 1L, 0L, do_location_id, 0L, 1L) AS (location_id, p, d)"))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.sum("p").alias("pickups"), F.sum("d").alias("dropoffs"))
    )
    entries = zone_rows.groupBy("location_id").agg(F.count(F.lit(1)).alias("entries"))
    both = usage.join(entries, "location_id", "full_outer").select(
        "location_id",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
    )
    used = (F.col("pickups") > 0) | (F.col("dropoffs") > 0)
    return both.where(((F.col("entries") == 0) & used) | (F.col("entries") >= 2)).orderBy("location_id")


def trip_time_keys(trips: DataFrame) -> DataFrame:
    """Every trip's month, day and hour labels and its tip ratio."""
    return trips.select(
        F.col(PICKUP).alias("pickup_ts"),
        month_key(PICKUP).alias("month"),
        day_key(PICKUP).alias("day"),
        hour_key(PICKUP).alias("hour"),
        tip_ratio().alias("tip_ratio"),
    )


CLEAN = "clean"
QUARANTINE = "quarantine"


def split_quarantine(trips: DataFrame, out_path: str, start=None, end=None) -> tuple[str, str]:
    """Write clean and quarantined rows in one pass, as two partitions of ``out_path``.

    Returns the folders of the clean table and the quarantine table.  Each row is
    written exactly once, so the two tables together equal the input.
    """
    tagged = tag_quarantine(trips, start, end).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit(QUARANTINE)).otherwise(F.lit(CLEAN))
    )
    write_partitions(tagged, out_path, ["status"])
    return f"{out_path}/status={CLEAN}", f"{out_path}/status={QUARANTINE}"


def quarantine_trips(trips: DataFrame, out_path: str | None = None, start=None, end=None) -> DataFrame:
    """Quarantined rows with their reasons; with ``out_path``, also publish both tables."""
    if out_path is None:
        return quarantined_rows(trips, start, end)
    split_quarantine(trips, out_path, start, end)
    schema = T.StructType([*tag_quarantine(trips, start, end).schema, T.StructField("status", T.StringType())])
    written = trips.sparkSession.read.schema(schema).parquet(out_path)
    return written.where(F.col("status") == QUARANTINE).drop("status")
