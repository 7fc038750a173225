"""Report plans: monthly tips, hourly pickups, daily destinations, data quality.

Every plan is a function of typed trip rows (and the zone lookup where labels are
needed) that returns a DataFrame; nothing is collected to the driver.  The ``.sql``
files beside the modules state, in DuckDB SQL over the raw tables, what each
report returns; the tests compare the plans with them.

In those statements a NaN is recognised through the value's text
(``CAST(x AS VARCHAR) IN ('nan', '-nan')``): DuckDB prunes Parquet row groups for
``isnan(x)`` using min/max statistics that do not record NaN, and so loses rows.
"""

from __future__ import annotations

from importlib import resources


def _sql_file(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def hourly_pickup_report_sql(zone_ids: list[int] | None = None) -> str:
    """The wide hourly report in DuckDB SQL, one column per report zone id.

    Built from the long-form statements for zone shares, tip statistics and the
    preferred payment; the zone columns follow from the id range.
    """
    from taxilens.schema import REPORT_ZONE_IDS

    ids = zone_ids or REPORT_ZONE_IDS
    columns = ",\n       ".join(
        f"coalesce(max(CASE WHEN pu_location_id = {i} THEN share END), 0.0) AS perc_PU{i}" for i in ids
    )
    return (
        f"WITH s AS ({_sql_file('hourly_zone_share')}),\n"
        f"t AS ({_sql_file('hourly_tip_stats')}),\n"
        f"p AS ({_sql_file('hourly_preferred_payment')}),\n"
        f"w AS (SELECT hour,\n       {columns}\n  FROM s GROUP BY hour)\n"
        "SELECT w.*, t.avg_tip, t.stddev_tip, p.pref_payment\n"
        "FROM w JOIN t ON w.hour = t.hour JOIN p ON w.hour = p.hour ORDER BY w.hour\n"
    )


PUBLISHED_REPORTS = ["monthly_tip_report", "monthly_tip_report_sql", "hourly_pickup_report", "daily_destination_report"]


def all_reports_sql() -> str:
    """Row count of each published report, from the reports' own statements."""
    parts = [
        f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({reference_sql(name).strip()}) AS r"
        for name in PUBLISHED_REPORTS
    ]
    return "\nUNION ALL\n".join(parts) + "\n"


def publish_reports_for_period_sql() -> str:
    """Rows, first and last period of each report from November 2021 to March 2022."""
    parts = []
    for name in PUBLISHED_REPORTS:
        report = reference_sql(name).strip().replace("2021-12-01", "2021-11-01").replace("2022-03-01", "2022-04-01")
        period = {"h": "hour", "d": "day"}.get(name[0], "month")
        order = f"CAST(split_part({period}, '-', 1) AS INT) * 100 + CAST(split_part({period}, '-', 2) AS INT)" if period == "month" else period
        parts.append(
            f"SELECT '{name}' AS report, count(*) AS row_count, arg_min({period}, {order}) AS first_period, "
            f"arg_max({period}, {order}) AS last_period FROM ({report}) AS r"
        )
    return "\nUNION ALL\n".join(parts) + "\n"


# A stream, once its input is exhausted, holds exactly its batch report's rows.
STREAM_EQUIVALENTS = {
    "stream_ingest_trip_lines": "parse_trip_lines",
    "stream_monthly_tip_stats": "monthly_tip_report",
    "stream_hourly_zone_counts": "hourly_zone_counts",
    "stream_hourly_tip_stats": "hourly_tip_stats",
    "stream_hourly_preferred_payment": "hourly_preferred_payment",
    "stream_daily_top_destinations": "daily_top_destinations",
    "stream_quarantine_trips": "quarantine_trips",
    "stream_trip_quality_counts": "trip_quality_summary",
}

_COMPOSED = {
    "hourly_pickup_report": hourly_pickup_report_sql,
    "all_reports": all_reports_sql,
    "publish_reports_for_period": publish_reports_for_period_sql,
    **{stream: (lambda batch=batch: _sql_file(batch)) for stream, batch in STREAM_EQUIVALENTS.items()},
}


def reference_sql(name: str) -> str:
    """The DuckDB statement that defines report ``name`` over the raw tables."""
    if name in _COMPOSED:
        return _COMPOSED[name]()
    return _sql_file(name)


def reference_sql_names() -> list[str]:
    """Names of all reports with a defining statement."""
    files = {p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    return sorted(files | set(_COMPOSED))
