"""The taxi zone lookup: one labelled entry per zone id.

The lookup is a small dimension (a few hundred rows), read from a CSV with a
header and quoted text fields, or from Parquet.  An id listed more than once keeps
its entry with the greatest label, so joins against it can never multiply trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.columns import zone_label
from taxilens.schema import ZONE_SCHEMA


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw lookup rows.  CSV is read with its header; quotes protect commas in names."""
    if path.lower().endswith((".csv", ".csv.gz", ".txt")):
        raw = (
            spark.read.schema(ZONE_SCHEMA)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    return raw.select(
        F.col("location_id").cast("bigint").alias("location_id"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def zone_lookup(raw: DataFrame) -> DataFrame:
    """One row per ``location_id``: the entry with the greatest label, plus ``label``."""
    best = (
        raw.where(F.col("location_id").isNotNull())
        .withColumn("label", zone_label())
        .groupBy("location_id")
        .agg(F.max(F.struct("label", "borough", "zone", "service_zone")).alias("e"))
    )
    return best.select(
        "location_id",
        F.col("e.borough").alias("borough"),
        F.col("e.zone").alias("zone"),
        F.col("e.service_zone").alias("service_zone"),
        F.col("e.label").alias("label"),
    )


def load_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup file and reduce it to one labelled entry per zone id."""
    return zone_lookup(read_zone_file(spark, path))
