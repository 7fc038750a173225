"""Hand-built trip rows for unit tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from taxilens.schema import TRIP_COLUMNS, TRIP_SCHEMA

DEFAULT = {
    "vendor_id": 1,
    "tpep_pickup_datetime": dt.datetime(2022, 1, 10, 8, 15, 0),
    "tpep_dropoff_datetime": dt.datetime(2022, 1, 10, 8, 30, 0),
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "ratecode_id": 1.0,
    "store_and_fwd_flag": "N",
    "pu_location_id": 1,
    "do_location_id": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 12.8,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "source_file": "trips_2022-01",
}


def trip(**changes):
    row = dict(DEFAULT)
    row.update(changes)
    return tuple(row[c] for c in TRIP_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def at(day: str, hour: int = 8, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    y, m, d = (int(x) for x in day.split("-"))
    return dt.datetime(y, m, d, hour, minute, second, micro)
