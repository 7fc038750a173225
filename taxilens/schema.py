"""Column names, types and study-period defaults shared by every job."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The monthly trip files, in file order.  Position matters for the text path:
# a trip line carries fields 0-18 in exactly this order.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("ratecode_id", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.LongType()),
    ("do_location_id", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("source_file", T.StringType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]
# Fields 0-18: what a trip text line carries (source_file travels beside it).
LINE_FIELDS = TRIP_FIELDS[:19]

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

PICKUP = "tpep_pickup_datetime"

# Study period, half open: [start, end), local wall-clock time without a zone.
PERIOD_START = _dt.datetime(2021, 12, 1)
PERIOD_END = _dt.datetime(2022, 3, 1)

# Payment code of credit-card trips.
CARD_PAYMENT = 1

# Required measures of each report's cleaning step.
TIP_MEASURES = ["tpep_pickup_datetime", "payment_type", "tip_amount", "tolls_amount", "total_amount"]
PICKUP_MEASURES = ["tpep_pickup_datetime", "pu_location_id", "payment_type", "tip_amount"]
DROPOFF_MEASURES = ["passenger_count", "do_location_id", "fare_amount"]

# Zone ids that get a column in the wide hourly report.
REPORT_ZONE_IDS = list(range(1, 266))
# Busiest destinations per day in the daily report.
TOP_DESTINATIONS = 5
