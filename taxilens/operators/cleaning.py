"""Row cleaning shared by the reports.

Each report cleans trips differently, so each test is a separate operator:

* a NaN in *any* floating column drops the row, even in a column the report never
  reads (nulls pass);
* the destination report forgives that NaN when the row also has an empty text
  field;
* rows missing a measure the report needs are dropped (null and NaN alike);
* only pickups inside the study period are kept;
* the tip reports keep card payments only.

Everything is a ``where`` on built-in expressions, so the period and payment tests
reach the Parquet scan as pushed filters.  Negative amounts, zero passengers and
repeated rows are deliberately left in.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions.columns import (
    any_blank,
    any_nan,
    floating_columns,
    pickup_in_period,
    string_columns,
)
from taxilens.schema import (
    CARD_PAYMENT,
    DROPOFF_MEASURES,
    PICKUP,
    PICKUP_MEASURES,
    TIP_MEASURES,
)


# A narrowed trip table keeps these precomputed flags in place of the columns
# they were computed from (see ``narrow_for_reports``).
NAN_FLAG = "row_has_nan"
BLANK_FLAG = "row_has_blank"


def nan_row(df: DataFrame) -> Column:
    """True when some floating column of ``df`` is NaN."""
    if NAN_FLAG in df.columns:
        return F.col(NAN_FLAG)
    return any_nan(floating_columns(df))


def blank_row(df: DataFrame) -> Column:
    """True when some text column of ``df`` is the empty string."""
    if BLANK_FLAG in df.columns:
        return F.col(BLANK_FLAG)
    return any_blank(string_columns(df))


REPORT_INPUT_COLUMNS = [
    "tpep_pickup_datetime",
    "passenger_count",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]


def narrow_for_reports(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Trips of the period reduced to what the four reports read, plus the row flags.

    The NaN and empty-text tests look at every column of a row, so they are
    evaluated here, once, and carried as two booleans; the reports then need nine
    columns instead of twenty.
    """
    kept = filter_pickup_period(trips, start, end)
    return kept.select(*REPORT_INPUT_COLUMNS, nan_row(trips).alias(NAN_FLAG), blank_row(trips).alias(BLANK_FLAG))


def drop_nan_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no NaN in any floating column; nulls are not NaN and pass."""
    return df.where(~nan_row(df))


def drop_nan_rows_unless_blank(df: DataFrame) -> DataFrame:
    """Drop a row with a NaN unless one of its text columns is exactly ''."""
    return df.where(~(nan_row(df) & ~blank_row(df)))


def present(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is null, nor NaN for a floating column."""
    floating = set(floating_columns(df))
    tests = []
    for c in columns:
        tests.append(F.col(c).isNotNull())
        if c in floating:
            tests.append(~F.isnan(F.col(c)))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def drop_missing_measures(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows where a required column is null, or NaN for a floating column.

    The default measures are those of the destination report.
    """
    return df.where(present(df, list(required or DROPOFF_MEASURES)))


def filter_pickup_period(
    df: DataFrame,
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
    column: str = PICKUP,
) -> DataFrame:
    """Keep pickups in ``[start, end)``, by default December 2021 to February 2022."""
    return df.where(pickup_in_period(start, end, column))


def filter_card_payments(df: DataFrame, code: int = CARD_PAYMENT) -> DataFrame:
    """Keep trips paid with ``code`` (credit card by default); a null code is dropped."""
    return df.where(F.col("payment_type") == F.lit(code).cast(T.LongType()))


def prepare_tip_trips(
    trips: DataFrame,
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
    payment: int | None = CARD_PAYMENT,
) -> DataFrame:
    """Cleaned trips of the period for the monthly tip report.

    ``payment=None`` keeps every payment type (for the by-payment breakdown).
    """
    kept = drop_nan_rows(trips).where(present(trips, TIP_MEASURES))
    kept = filter_pickup_period(kept, start, end)
    if payment is not None:
        kept = filter_card_payments(kept, payment)
    return kept.select(
        F.col(PICKUP).alias("pickup_ts"), "payment_type", "tip_amount", "tolls_amount", "total_amount"
    )


def prepare_pickup_trips(
    trips: DataFrame,
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
) -> DataFrame:
    """Cleaned trips of the period, every payment type, for the hourly pickup report."""
    kept = drop_nan_rows(trips).where(present(trips, PICKUP_MEASURES))
    kept = filter_pickup_period(kept, start, end)
    return kept.select(F.col(PICKUP).alias("pickup_ts"), "pu_location_id", "payment_type", "tip_amount")


def prepare_dropoff_trips(
    trips: DataFrame,
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
) -> DataFrame:
    """Cleaned trips of the period for the destination report.

    Keeps the pickup (not drop-off) time, passengers, drop-off zone and fare.  A NaN
    row survives here when it also has an empty text field.
    """
    kept = drop_nan_rows_unless_blank(trips).where(present(trips, DROPOFF_MEASURES))
    kept = filter_pickup_period(kept, start, end)
    return kept.select(F.col(PICKUP).alias("pickup_ts"), "passenger_count", "do_location_id", "fare_amount")


REASONS = ("nan", "null_measure", "out_of_period")
QUARANTINE_MEASURES = ["passenger_count", "payment_type", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]


def quarantine_reasons(
    df: DataFrame,
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
) -> Column:
    """Array of the reasons a trip row fails, in the order nan, null_measure, out_of_period."""
    null_measure = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in QUARANTINE_MEASURES])
    out_of_period = ~F.coalesce(pickup_in_period(start, end), F.lit(False))
    return F.array_compact(
        F.array(
            F.when(nan_row(df), F.lit("nan")),
            F.when(null_measure, F.lit("null_measure")),
            F.when(out_of_period, F.lit("out_of_period")),
        )
    )


def tag_quarantine(df: DataFrame, start=None, end=None) -> DataFrame:
    """All rows with a ``reasons`` array; an empty array marks a clean row."""
    return df.withColumn("reasons", quarantine_reasons(df, start, end))


def quarantined_rows(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with at least one reason, all columns unchanged plus ``reasons``."""
    return tag_quarantine(df, start, end).where(F.size("reasons") > 0)
