"""Hand-worked cases for the cleaning rules, labels, rankings and reshaping."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from taxilens.functions.columns import hour_key, rounded_share
from taxilens.operators import cleaning
from taxilens.plans import daily, hourly, monthly
from taxilens.sources.trips import MissingColumnError, scan_trips
from taxilens.sources.zones import read_zone_file, zone_lookup
from tests.trips import at, trip, trips_df

NAN = float("nan")


def zones_df(spark, rows):
    return zone_lookup(spark.createDataFrame(rows, "location_id bigint, borough string, zone string, service_zone string"))


@pytest.fixture()
def zones(spark):
    return zones_df(spark, [(i, "Boro", f"Zone {i}", "Yellow Zone") for i in range(1, 7)])


def test_zero_denominator_rules(spark):
    rows = [
        trip(tip_amount=2.0, tolls_amount=0.0, total_amount=10.0),
        trip(tip_amount=0.0, tolls_amount=5.0, total_amount=5.0),
        trip(tip_amount=1.0, tolls_amount=5.0, total_amount=5.0),
        trip(tpep_pickup_datetime=at("2022-02-03"), tip_amount=0.0, tolls_amount=5.0, total_amount=5.0),
    ]
    df = trips_df(spark, rows)
    q1 = {r["month"]: r for r in monthly.monthly_tip_report(df).collect()}
    q1s = {r["month"]: r for r in monthly.monthly_tip_report_sql(df).collect()}
    assert set(q1) == {"2022-1"}
    assert q1["2022-1"]["tip_percentage"] == pytest.approx(0.2) and q1["2022-1"]["trips_number"] == 1
    assert q1s["2022-1"]["tip_percentage"] == pytest.approx(0.2) and q1s["2022-1"]["trips_number"] == 3
    assert q1s["2022-2"]["tip_percentage"] is None and q1s["2022-2"]["trips_number"] == 1
    rec = {r["month"]: r for r in monthly.monthly_report_reconciliation(df).collect()}
    assert rec["2022-1"]["undefined_ratio_trips"] == 2


def test_nan_anywhere_drops_row_but_null_does_not(spark):
    df = trips_df(spark, [trip(airport_fee=NAN), trip(airport_fee=None)])
    assert cleaning.drop_nan_rows(df).count() == 1
    assert monthly.monthly_tip_report(df).collect()[0]["trips_number"] == 1
    assert hourly.hourly_trip_counts(df).collect()[0]["trips"] == 1
    assert daily.daily_destination_stats(df).collect()[0]["trips"] == 1


def test_empty_text_exempts_nan_in_destination_report_only(spark):
    df = trips_df(spark, [trip(airport_fee=NAN, store_and_fwd_flag=""), trip(airport_fee=NAN, store_and_fwd_flag=None)])
    assert daily.daily_destination_stats(df).collect()[0]["trips"] == 1
    assert monthly.monthly_tip_report(df).count() == 0
    assert hourly.hourly_trip_counts(df).count() == 0
    spaces = trips_df(spark, [trip(airport_fee=NAN, store_and_fwd_flag="  ")])
    assert cleaning.drop_nan_rows_unless_blank(spaces).count() == 0


def test_missing_measures_leave_only_their_report(spark):
    df = trips_df(spark, [trip(passenger_count=None), trip(total_amount=None)])
    assert monthly.monthly_tip_report(df).collect()[0]["trips_number"] == 1
    assert daily.daily_destination_stats(df).collect()[0]["trips"] == 1
    assert hourly.hourly_trip_counts(df).collect()[0]["trips"] == 2
    nan_pax = trips_df(spark, [trip(passenger_count=NAN, store_and_fwd_flag="")])
    assert cleaning.drop_missing_measures(nan_pax).count() == 0


def test_population_deviation(spark):
    df = trips_df(
        spark,
        [
            trip(tip_amount=1.0, pu_location_id=1),
            trip(tip_amount=3.0, pu_location_id=2, payment_type=2),
            trip(tpep_pickup_datetime=at("2022-01-10", 9), tip_amount=4.0),
        ],
    )
    stats = {r["hour"]: r for r in hourly.hourly_tip_stats(df).collect()}
    assert stats["2022-01-10-08"]["avg_tip"] == 2.0 and stats["2022-01-10-08"]["stddev_tip"] == 1.0
    assert stats["2022-01-10-09"]["avg_tip"] == 4.0 and stats["2022-01-10-09"]["stddev_tip"] == 0.0
    wide = {r["hour"]: r for r in hourly.hourly_pickup_report(df).collect()}
    assert wide["2022-01-10-08"]["stddev_tip"] == pytest.approx(1.0)
    assert wide["2022-01-10-09"]["stddev_tip"] == 0.0


def test_ties_go_to_lowest_code_and_id(spark, zones):
    pays = trips_df(spark, [trip(payment_type=p) for p in (2, 2, 1, 1)])
    assert hourly.hourly_preferred_payment(pays).collect()[0]["pref_payment"] == 1
    ranking = hourly.hourly_payment_ranking(pays).orderBy("rank").collect()
    assert [(r["rank"], r["payment_type"]) for r in ranking] == [(1, 1), (2, 2)]
    spread = trips_df(spark, [trip(do_location_id=z) for z in range(6, 0, -1)])
    top = daily.daily_top_destinations(spread, zones).orderBy("rank").collect()
    assert [r["do_location_id"] for r in top] == [1, 2, 3, 4, 5]


def test_daily_report_values_match_headers(spark, zones):
    df = trips_df(spark, [trip(fare_amount=10.0, passenger_count=1.0), trip(fare_amount=20.0, passenger_count=3.0), trip(do_location_id=3)])
    report = daily.daily_destination_report(df, zones)
    assert len(report.columns) == 21
    row = report.collect()[0]
    assert row["DO0"] == "Boro/Zone 2/Yellow Zone"
    assert row["avg_fare_DO0"] == 15.0 and row["stddev_fare_DO0"] == 5.0 and row["avg_pax_DO0"] == 2.0
    assert row["DO1"] == "Boro/Zone 3/Yellow Zone"
    assert all(row[f"DO{i}"] is None and row[f"avg_fare_DO{i}"] is None for i in range(2, 5))


def test_months_sort_by_date_not_text(spark):
    df = trips_df(spark, [trip(tpep_pickup_datetime=at("2022-10-05")), trip(tpep_pickup_datetime=at("2022-02-05"))])
    report = monthly.monthly_tip_report(df, start="2022-01-01 00:00:00", end="2023-01-01 00:00:00")
    assert [r["month"] for r in report.collect()] == ["2022-2", "2022-10"]


def test_zone_labels(spark, tmp_path):
    # A made-up lookup: a quoted name with a comma, a doubled id, padded text.
    path = tmp_path / "zones.csv"
    path.write_text(
        'LocationID,Borough,Zone,service_zone\n'
        '1,"Boro A","Harbor, North","Yellow Zone"\n'
        '2,"Boro B","  Spaced  ",\n'
        '2,"Boro B","Zeta","Boro Zone"\n',
        encoding="utf-8",
    )
    lookup = zone_lookup(read_zone_file(spark, str(path)))
    labels = {r["location_id"]: r["label"] for r in lookup.collect()}
    assert labels == {1: "Boro A/Harbor, North/Yellow Zone", 2: "Boro B/Zeta/Boro Zone"}
    df = trips_df(spark, [trip(do_location_id=7), trip(do_location_id=1), trip(do_location_id=2)])
    top = daily.daily_top_destinations(df, lookup).collect()
    assert len(top) == 3
    assert {r["do_location_id"]: r["label"] for r in top}[7] is None


def test_hour_label_ignores_session_zone(spark):
    df = trips_df(spark, [trip(tpep_pickup_datetime=at("2022-03-13", 2, 30)), trip(tpep_pickup_datetime=at("2022-01-02", 3, 59, 59, 123456))])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        labels = sorted(r[0] for r in df.select(hour_key()).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert labels == ["2022-01-02-03", "2022-03-13-02"]


def test_share_pivot_and_outside_ids(spark):
    df = trips_df(spark, [trip(pu_location_id=1), trip(pu_location_id=1), trip(pu_location_id=999)])
    row = hourly.hourly_pickup_report(df).collect()[0]
    assert len(row) == 269
    assert row["perc_PU1"] == 66.67
    assert all(row[f"perc_PU{i}"] == 0.0 for i in range(2, 266))
    assert row["pref_payment"] == 1


def test_single_precision_share(spark):
    got = spark.createDataFrame([(1, 32), (7, 4000), (2, 3)], "n bigint, total bigint").select(rounded_share("n", "total")).collect()
    assert [r[0] for r in got] == [3.13, 0.17, 66.67]


def test_period_bounds_to_the_microsecond(spark):
    edges = [at("2021-11-30", 23, 59, 59, 999999), at("2021-12-01", 0), at("2022-02-28", 23, 59, 59), at("2022-03-01", 0)]
    df = trips_df(spark, [trip(tpep_pickup_datetime=t) for t in edges])
    kept = sorted(r[0] for r in cleaning.filter_pickup_period(df).select("tpep_pickup_datetime").collect())
    assert kept == edges[1:3]


def test_negative_fare_and_zero_passengers_stay(spark):
    df = trips_df(spark, [trip(fare_amount=-5.0), trip(passenger_count=0.0)])
    assert cleaning.prepare_dropoff_trips(df).count() == 2


def test_repeated_trip_in_two_files_counts_twice(spark, tmp_path):
    one = trips_df(spark, [trip()])
    one.write.parquet(str(tmp_path / "a"))
    one.write.parquet(str(tmp_path / "b"))
    both = scan_trips(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert monthly.monthly_tip_report(both).collect()[0]["trips_number"] == 2


def test_scan_fails_on_missing_column(spark, tmp_path):
    trips_df(spark, [trip()]).drop("tip_amount").write.parquet(str(tmp_path / "x"))
    with pytest.raises(MissingColumnError):
        scan_trips(spark, [str(tmp_path / "x")])


def test_scan_passes_extra_columns_and_casts_by_name(spark, tmp_path):
    from pyspark.sql import functions as F

    df = trips_df(spark, [trip(), trip(airport_fee=1.0)]).withColumn("vendor_id", F.col("vendor_id").cast("int"))
    df = df.withColumn("extra_measure", F.when(F.col("airport_fee") == 1.0, F.lit(NAN)).otherwise(F.lit(1.0)))
    df.select(*reversed(df.columns)).write.parquet(str(tmp_path / "x"))
    scanned = scan_trips(spark, [str(tmp_path / "x")])
    assert scanned.schema["vendor_id"].dataType.simpleString() == "bigint"
    assert scanned.columns[-1] == "extra_measure"
    assert cleaning.drop_nan_rows(scanned).count() == 1


def test_sort_by_trip_count_positions(spark):
    rows = [trip(do_location_id=z, tpep_pickup_datetime=at(d)) for z, d, n in [(1, "2022-01-01", 3), (2, "2022-01-01", 1), (3, "2022-01-02", 3)] for _ in range(n)]
    result = daily.sort_by_trip_count(trips_df(spark, rows)).collect()
    assert [(r["day"], r["do_location_id"], r["trips"], r["position"]) for r in result] == [
        ("2022-01-01", 1, 3, 1),
        ("2022-01-02", 3, 3, 2),
        ("2022-01-01", 2, 1, 3),
    ]


def test_quarantine_reasons_in_order(spark):
    df = trips_df(spark, [trip(tip_amount=NAN, fare_amount=None, tpep_pickup_datetime=at("2029-01-01")), trip()])
    from taxilens.plans import quality

    rows = quality.quarantine_trips(df).collect()
    assert len(rows) == 1 and rows[0]["reasons"] == ["nan", "null_measure", "out_of_period"]


def test_map_shares_sum_to_hundred(spark, root):
    trips = scan_trips(spark, [f"{root}/sf0.001/trip_records.parquet"])
    for r in hourly.hourly_zone_distribution(trips).collect():
        shares = r["shares"]
        assert abs(sum(shares.values()) - 100) <= 0.005 * len(shares) + 1e-9


def test_preferred_payment_is_rank_one(spark, root):
    trips = scan_trips(spark, [f"{root}/odd/trip_records.parquet"])
    pref = {r["hour"]: r["pref_payment"] for r in hourly.hourly_preferred_payment(trips).collect()}
    first = {r["hour"]: r["payment_type"] for r in hourly.hourly_payment_ranking(trips).where("rank = 1").collect()}
    assert pref == first


def test_results_do_not_depend_on_partitioning(spark, root):
    trips = scan_trips(spark, [f"{root}/odd/trip_records.parquet"])
    a = sorted(tuple(r) for r in daily.daily_destination_ranking(trips).collect())
    b = sorted(tuple(r) for r in daily.daily_destination_ranking(trips.repartition(13)).collect())
    assert a == b


def test_nan_ratio_and_null_ratio(spark):
    from taxilens.plans import quality

    df = trips_df(spark, [trip(tip_amount=NAN), trip(total_amount=0.0, tolls_amount=0.0), trip(total_amount=None)])
    ratios = [r["tip_ratio"] for r in quality.trip_time_keys(df).collect()]
    assert math.isnan(ratios[0]) and ratios[1] is None and ratios[2] is None


def test_rows_unchanged_by_filters(spark):
    rows = [trip(), trip(store_and_fwd_flag="")]
    df = trips_df(spark, rows)
    assert sorted(cleaning.drop_nan_rows(df).collect(), key=str) == sorted((Row(**dict(zip(df.columns, r))) for r in rows), key=str)


def test_copies_compare_nan_null_and_signed_zero_as_equal(spark):
    from taxilens.plans import quality

    rows = [
        trip(tip_amount=NAN, passenger_count=None, extra=-0.0),
        trip(tip_amount=NAN, passenger_count=None, extra=0.0),
        trip(tip_amount=NAN, passenger_count=None, extra=0.0),
        trip(tpep_pickup_datetime=at("2022-01-10", 8, 15, 0, 1)),
        trip(),
        trip(source_file="trips_2022-02"),
    ]
    df = trips_df(spark, rows)
    dups = quality.duplicate_trip_rows(df).collect()
    assert len(dups) == 1 and dups[0]["copies"] == 3
    summary = {r["source_file"]: r for r in quality.trip_quality_summary(df).collect()}
    assert summary["trips_2022-01"]["repeated_rows"] == 2 and summary["trips_2022-01"]["rows"] == 5
    assert summary["trips_2022-02"]["repeated_rows"] == 0
