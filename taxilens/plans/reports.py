"""The four published reports: their plans, headers, orders and schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.plans import daily, hourly, monthly
from taxilens.schema import REPORT_ZONE_IDS, TOP_DESTINATIONS


@dataclass(frozen=True)
class Report:
    name: str
    #: (trips, zones, start, end) -> the report of the trips picked up from start to before end.
    build: Callable[..., DataFrame]
    period_column: str
    header: str
    schema: T.StructType


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MONTHLY_SCHEMA = _schema([("month", T.StringType()), ("tip_percentage", T.DoubleType()), ("trips_number", T.LongType())])
HOURLY_SCHEMA = _schema(
    [("hour", T.StringType())]
    + [(f"perc_PU{i}", T.DoubleType()) for i in REPORT_ZONE_IDS]
    + [("avg_tip", T.DoubleType()), ("stddev_tip", T.DoubleType()), ("pref_payment", T.LongType())]
)
_daily_fields = [("day", T.StringType())]
for _i in range(TOP_DESTINATIONS):
    _daily_fields += [
        (f"DO{_i}", T.StringType()),
        (f"avg_pax_DO{_i}", T.DoubleType()),
        (f"avg_fare_DO{_i}", T.DoubleType()),
        (f"stddev_fare_DO{_i}", T.DoubleType()),
    ]
DAILY_SCHEMA = _schema(_daily_fields)

REPORTS: list[Report] = [
    Report(
        "monthly_tip_report",
        lambda t, z, start=None, end=None: monthly.monthly_tip_report(t, start, end),
        "month", "YYYY-MM", MONTHLY_SCHEMA,
    ),
    Report(
        "hourly_pickup_report",
        lambda t, z, start=None, end=None: hourly.hourly_pickup_report(t, start, end),
        "hour", "YYYY-MM-DD-HH", HOURLY_SCHEMA,
    ),
    Report(
        "daily_destination_report",
        lambda t, z, start=None, end=None: daily.daily_destination_report(t, z, start=start, end=end),
        "day", "YYYY-MM-DD", DAILY_SCHEMA,
    ),
    Report(
        "monthly_tip_report_sql",
        lambda t, z, start=None, end=None: monthly.monthly_tip_report_sql(t, start, end),
        "month", "YYYY-MM", MONTHLY_SCHEMA,
    ),
]
REPORTS_BY_NAME = {r.name: r for r in REPORTS}


def period_order(report: Report) -> list[Column]:
    """Expressions that sort a report chronologically.

    Day and hour labels are zero-padded, so text order is time order.  Month labels
    are not padded ('2022-10' < '2022-2' as text), so sort by year, then month number.
    """
    period = F.col(report.period_column)
    if report.period_column == "month":
        parts = F.split(period, "-")
        return [F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int")]
    return [period]
