"""Entry points over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

A folder holds ``trip_records.parquet`` (the monthly files, one ``source_file``
each), ``trip_lines.parquet`` (the same kind of trips as text lines) and
``taxi_zones.parquet`` (the zone lookup).  Each job reads what it needs and
returns its result.  Jobs that publish files write them under the session's
shared working folder (see ``taxilens.session.work_folder``); a production run
calls the plan functions with its own paths instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators import cleaning
from taxilens.plans import busy, daily, forecast, hourly, monthly, publish, quality, summaries, zone_groups
from taxilens.plans.reports import REPORTS_BY_NAME, period_order
from taxilens.session import work_folder
from taxilens.sinks.csv import read_report_csv, write_report_csv
from taxilens.sources import lines as text_lines
from taxilens.sources.trips import scan_trips
from taxilens.sources.zones import load_zone_lookup, read_zone_file


def trips_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trip_records.parquet"


def lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trip_lines.parquet"


def zones_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/taxi_zones.parquet"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_trips(spark, [trips_path(data_dir)])


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_zone_lookup(spark, zones_path(data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(lines_path(data_dir))


def _published(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Write a report as its CSV folder and return what was written."""
    spec = REPORTS_BY_NAME[name]
    path = work_folder(spark, "reports", name, unique=True)
    write_report_csv(report, path, period_order(spec), {spec.period_column: spec.header})
    return read_report_csv(spark, path, spec.schema)


# ------------------------------------------------------------ sources


def scan_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trips(spark, data_dir)


def load_zone_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zones(spark, data_dir)


def export_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    exported = text_lines.export_trip_lines(_trips(spark, data_dir))
    path = work_folder(spark, "exports", "trip_lines", unique=True)
    text_lines.write_trip_lines(exported, path)
    return exported


def parse_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines.ingest_trip_lines(_lines(spark, data_dir), work_folder(spark, "ingest", "trip_lines", unique=True))


def trip_lines_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines.trip_lines_quality_summary(_lines(spark, data_dir))


def monthly_tip_report_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = text_lines.parse_trip_lines(_lines(spark, data_dir))
    return monthly.monthly_tip_report(parsed)


# ------------------------------------------------------------ cleaning


def drop_nan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_nan_rows(_trips(spark, data_dir))


def drop_nan_rows_unless_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_nan_rows_unless_blank(_trips(spark, data_dir))


def drop_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_measures(_trips(spark, data_dir))


def filter_pickup_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_pickup_period(_trips(spark, data_dir))


def filter_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_card_payments(_trips(spark, data_dir))


def prepare_tip_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_tip_trips(_trips(spark, data_dir))


def prepare_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_pickup_trips(_trips(spark, data_dir))


def prepare_dropoff_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_dropoff_trips(_trips(spark, data_dir))


def tip_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.tip_trips_view(_trips(spark, data_dir))


def trip_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_time_keys(_trips(spark, data_dir))


# ------------------------------------------------------------ monthly


def monthly_tip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "monthly_tip_report", monthly.monthly_tip_report(_trips(spark, data_dir)))


def monthly_tip_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "monthly_tip_report_sql", monthly.monthly_tip_report_sql(_trips(spark, data_dir)))


def tip_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.tip_figure_revisions(monthly.monthly_tip_sums(_trips(spark, data_dir)))


def monthly_tip_report_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_tip_report_by_payment(_trips(spark, data_dir))


def monthly_tip_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_tip_by_pickup_borough(_trips(spark, data_dir), _zones(spark, data_dir))


def monthly_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_report_reconciliation(_trips(spark, data_dir))


def zone_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.zone_monthly_summary(_trips(spark, data_dir))


def sampled_monthly_tip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.sampled_monthly_tip_report(scan_trips(spark, [trips_path(data_dir)], row_ids=True))


def approx_monthly_tip_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.approx_monthly_tip_ratio_quantiles(_trips(spark, data_dir))


# ------------------------------------------------------------ hourly


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_trip_counts(_trips(spark, data_dir))


def hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_zone_counts(_trips(spark, data_dir))


def hourly_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_zone_balance(_trips(spark, data_dir))


def hourly_busy_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    return busy.hourly_busy_taxis(_trips(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str, forecast_start: str = "2022-02-22") -> DataFrame:
    return forecast.zone_demand_forecast(_trips(spark, data_dir), forecast_start)


def zone_profile_groups(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    return zone_groups.zone_profile_groups(_trips(spark, data_dir), groups)


def hourly_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_tip_stats(_trips(spark, data_dir))


def hourly_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_payment_counts(_trips(spark, data_dir))


def hourly_preferred_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_preferred_payment(_trips(spark, data_dir))


def hourly_payment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_payment_ranking(_trips(spark, data_dir))


def hourly_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_zone_share(_trips(spark, data_dir))


def hourly_zone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_zone_distribution(_trips(spark, data_dir))


def hourly_zone_share_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_zone_share_labelled(_trips(spark, data_dir), _zones(spark, data_dir))


def borough_hourly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.borough_hourly_shares(_trips(spark, data_dir), _zones(spark, data_dir))


def join_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.join_hourly_totals(_trips(spark, data_dir))


def join_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.join_hourly_metrics(_trips(spark, data_dir))


def hourly_pickup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "hourly_pickup_report", hourly.hourly_pickup_report(_trips(spark, data_dir)))


def approx_hourly_tip_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.approx_hourly_tip_median(_trips(spark, data_dir))


def approx_hourly_distinct_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.approx_hourly_distinct_zones(_trips(spark, data_dir))


# ------------------------------------------------------------ daily


def daily_destination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_destination_stats(_trips(spark, data_dir))


def daily_destination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_destination_ranking(_trips(spark, data_dir))


def daily_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_top_destinations(_trips(spark, data_dir), _zones(spark, data_dir))


def daily_destination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = daily.daily_destination_report(_trips(spark, data_dir), _zones(spark, data_dir))
    return _published(spark, "daily_destination_report", report)


def sort_by_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.sort_by_trip_count(_trips(spark, data_dir))


def daily_top_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_top_pickups(_trips(spark, data_dir), _zones(spark, data_dir))


def daily_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_zone_flows(_trips(spark, data_dir), _zones(spark, data_dir))


def fare_quantiles_for_period(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Store the daily summaries, then answer the period from them."""
    store = work_folder(spark, "fare_summaries", unique=True)
    summaries.daily_fare_summaries(_trips(spark, data_dir)).write.parquet(store)
    return summaries.fare_quantiles(spark.read.parquet(store), start, end)


def approx_daily_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.approx_daily_fare_quantiles(_trips(spark, data_dir))


def approx_daily_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.approx_daily_top_destinations(_trips(spark, data_dir))


# ------------------------------------------------------------ quality


def trip_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_quality_summary(_trips(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_trips(_trips(spark, data_dir), work_folder(spark, "quarantine", "trips", unique=True))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_rows(_trips(spark, data_dir))


def approx_distinct_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_trip_rows(_trips(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.misfiled_trips(_trips(spark, data_dir))


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zone_reference_check(_trips(spark, data_dir), read_zone_file(spark, zones_path(data_dir)))


# ------------------------------------------------------------ publishing


def publish_reports_for_period(
    spark: SparkSession, data_dir: str, start: str = "2021-11-01", end: str = "2022-04-01"
) -> DataFrame:
    """Publish the four reports for another period and return what each covers."""
    root = work_folder(spark, "period", unique=True)
    publish.all_reports(spark, [trips_path(data_dir)], zones_path(data_dir), [root], start, end)
    return publish.published_periods(spark, root)


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.plans import publish

    roots = [work_folder(spark, "published", kind, unique=True) for kind in ("primary", "replica")]
    return publish.all_reports(spark, [trips_path(data_dir)], zones_path(data_dir), roots)


# ------------------------------------------------------------ streams
#
# Each stream job reads the folder's table as a file stream, processes everything
# available (in as many micro-batches as the source offers), and returns the
# published result.  Checkpoints and results live in a fresh folder per call.


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_folder(spark, "streams", name, unique=True)
    return f"{base}/result", f"{base}/checkpoint"


def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming.runner import table_files, trip_stream

    return trip_stream(spark, *table_files(spark, data_dir, "trip_records.parquet"))


def stream_monthly_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "monthly_tip_stats")
    run_to_end(streams.monthly_tip_stats(_trip_stream(spark, data_dir), out, checkpoint))
    result = spark.read.parquet(out)
    parts = F.split("month", "-")
    return result.orderBy(F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int"))


def stream_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "hourly_zone_counts")
    run_to_end(streams.hourly_zone_counts(_trip_stream(spark, data_dir), out, checkpoint))
    return spark.read.parquet(out)


def stream_hourly_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "hourly_tip_stats")
    run_to_end(streams.hourly_tip_stats(_trip_stream(spark, data_dir), out, checkpoint))
    return spark.read.parquet(out)


def stream_hourly_preferred_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "hourly_preferred_payment")
    run_to_end(streams.hourly_preferred_payment(_trip_stream(spark, data_dir), out, checkpoint))
    return spark.read.parquet(out)


def stream_daily_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "daily_top_destinations")
    run_to_end(streams.daily_top_destinations(_trip_stream(spark, data_dir), _zones(spark, data_dir), out, checkpoint))
    return spark.read.parquet(out)


def stream_quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "quarantine_trips")
    run_to_end(streams.quarantine_trips(_trip_stream(spark, data_dir), out, checkpoint))
    rows = spark.read.parquet(out)
    return rows.where(F.col("status") == "quarantine").drop("status", "batch_id")


def stream_ingest_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import line_stream, run_to_end, table_files

    out, checkpoint = _stream_folders(spark, "ingest_trip_lines")
    lines = line_stream(spark, *table_files(spark, data_dir, "trip_lines.parquet"))
    run_to_end(streams.ingest_trip_lines(lines, out, checkpoint))
    return text_lines.read_parsed(spark, out)


def stream_trip_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "trip_quality_counts")
    for query in streams.trip_quality_counts(_trip_stream(spark, data_dir), f"{out}/counts", f"{out}/distinct", checkpoint):
        run_to_end(query)
    return streams.read_quality_counts(spark, f"{out}/counts", f"{out}/distinct")


def stream_hourly_zone_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    from taxilens.streaming import reports as streams
    from taxilens.streaming.runner import run_to_end

    out, checkpoint = _stream_folders(spark, "hourly_zone_counts_watermarked")
    run_to_end(streams.hourly_zone_counts_watermarked(_trip_stream(spark, data_dir), out, checkpoint))
    # No hour may have closed yet, and then nothing has been written.
    return spark.read.schema("hour string, pu_location_id bigint, trips bigint").parquet(out)
