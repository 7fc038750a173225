"""Built-in column expressions used by the cleaning steps and the reports.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.schema import PERIOD_END, PERIOD_START, PICKUP


def floating_columns(df: DataFrame) -> list[str]:
    """Names of the DOUBLE and FLOAT columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def string_columns(df: DataFrame) -> list[str]:
    """Names of the STRING columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _any(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def any_nan(columns: list[str]) -> Column:
    """True when any of ``columns`` is NaN.  A null is not NaN, so it yields False."""
    return _any([F.isnan(F.col(c)) for c in columns])


def any_blank(columns: list[str]) -> Column:
    """True when any of ``columns`` is exactly the empty string (a null is not)."""
    return _any([F.col(c).eqNullSafe(F.lit("")) for c in columns])


def _ntz(value: _dt.datetime | str) -> Column:
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def period_bounds(start: _dt.datetime | str | None, end: _dt.datetime | str | None) -> tuple[Column, Column]:
    """The half-open period as TIMESTAMP_NTZ literals (constant-folded by Catalyst)."""
    return _ntz(start or PERIOD_START), _ntz(end or PERIOD_END)


def pickup_in_period(
    start: _dt.datetime | str | None = None,
    end: _dt.datetime | str | None = None,
    column: str = PICKUP,
) -> Column:
    """``start <= pickup < end``.  A plain range test, so it reaches the Parquet scan."""
    lo, hi = period_bounds(start, end)
    ts = F.col(column)
    return (ts >= lo) & (ts < hi)


def _text(ts: Column) -> Column:
    # 'yyyy-MM-dd HH:mm:ss[.ffffff]'.  Casting TIMESTAMP_NTZ to text reads the
    # wall clock as stored, whatever the session time zone.
    return ts.cast("string")


def month_key(ts: Column | str = PICKUP) -> Column:
    """Month label without zero padding: ``2022-1``, ``2021-12``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat_ws("-", F.year(ts).cast("string"), F.month(ts).cast("string"))


def padded_month_key(ts: Column | str = PICKUP) -> Column:
    """Zero-padded month label: ``2022-01``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(_text(ts), 1, 7)


def day_key(ts: Column | str = PICKUP) -> Column:
    """Zero-padded date label: ``2022-01-02``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(_text(ts), 1, 10)


def hour_key(ts: Column | str = PICKUP) -> Column:
    """Date and 24-hour hour: ``2022-01-02-03``; not the hour of day alone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    text = _text(ts)
    return F.concat(F.substring(text, 1, 10), F.lit("-"), F.substring(text, 12, 2))


def tip_denominator() -> Column:
    """``total_amount - tolls_amount``: the fare base the tip is measured against."""
    return F.col("total_amount") - F.col("tolls_amount")


def tip_ratio() -> Column:
    """``tip / (total - tolls)`` as a fraction; null for a zero denominator or a null input.

    ``try_divide`` keeps ANSI mode from raising on a zero denominator and lets NaN
    inputs propagate as NaN.
    """
    return F.try_divide(F.col("tip_amount"), tip_denominator())


def rounded_share(n: Column | str, total: Column | str) -> Column:
    """``100 * n / total`` divided in single precision, then rounded half up to 2 places.

    The quotient is a float, as in the original job, so 7 of 4,000 gives 0.17 and
    1 of 32 gives 3.13.  Spark divides in double, and rounding a double quotient of
    two floats to float equals the float quotient, so the result is exact.  The
    float widened to double and multiplied by 100 is exact as well, so ``floor(x +
    0.5)`` is a true half-up rounding of the float's decimal value.
    """
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    quotient = ((n * 100).cast("float") / total.cast("float")).cast("float").cast("double")
    return F.floor(quotient * 100 + 0.5) / 100


def zone_label(borough: str = "borough", zone: str = "zone", service_zone: str = "service_zone") -> Column:
    """``borough/zone/service_zone`` with a null part as empty text; text kept as stored."""
    return F.concat_ws(
        "/",
        F.coalesce(F.col(borough), F.lit("")),
        F.coalesce(F.col(zone), F.lit("")),
        F.coalesce(F.col(service_zone), F.lit("")),
    )


HOUR_MICROS = 3_600_000_000


def wall_micros(ts: Column | str) -> Column:
    """Microseconds of the stored wall clock since 1970-01-01 00:00, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    whole = (F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)) * F.lit(HOUR_MICROS) + F.minute(ts).cast("bigint") * 60_000_000
    return whole + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def hour_label(hours: Column | str) -> Column:
    """The label of :func:`hour_key` for a number of hours since 1970-01-01 00:00."""
    hours = F.col(hours) if isinstance(hours, str) else hours
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    return F.concat_ws("-", day.cast("string"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))
