"""Text path: rendering trips as lines, parsing them back, and rejecting bad lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxilens.schema import LINE_FIELDS
from taxilens.sources import lines
from taxilens.sources.trips import scan_trips
from tests.compare import assert_same_rows
from tests.trips import at, trip, trips_df

NAMES = [n for n, _ in LINE_FIELDS]


def test_export_then_parse_gives_back_every_field(spark, root):
    trips = scan_trips(spark, [f"{root}/odd/trip_records.parquet"])
    exported = lines.export_trip_lines(trips).withColumn("line_id", F.monotonically_increasing_id())
    parsed = lines.parse_trip_lines(exported)
    assert parsed.count() == trips.count()
    assert_same_rows([tuple(r) for r in parsed.select(*NAMES).collect()], [tuple(r) for r in trips.select(*NAMES).collect()], "round trip")


def test_line_format(spark):
    row = trip(
        tpep_pickup_datetime=at("2022-01-02", 3, 4, 5, 500000),
        passenger_count=None,
        trip_distance=float("nan"),
        fare_amount=3.0,
        extra=-0.5,
        tip_amount=2.5,
        tolls_amount=12345678.9,
        improvement_surcharge=-0.0,
        store_and_fwd_flag="",
    )
    text = lines.export_trip_lines(trips_df(spark, [row])).collect()[0]["line"]
    fields = text.split(",")
    assert len(fields) == 19
    assert fields[1] == "2022-01-02 03:04:05.500000" and fields[2] == "2022-01-10 08:30:00.000000"
    assert fields[3] == "null" and fields[4] == "NaN" and fields[6] == ""
    assert fields[10] == "3.0" and fields[11] == "-0.5" and fields[13] == "2.5"
    assert fields[14] == "12345678.9" and fields[15] == "-0.0"


def test_outcomes(spark):
    good = "2,2022-01-02 03:04:05,2022-01-02 03:10:00.5,1.0,1.2,1.0,N,10,20,1,7.5,0.0,0.5,2.0,0.0,0.3,10.3,2.5,0.0"
    # Made-up lines covering each way a line can fail.
    samples = [
        (1, good, "valid"),
        (2, good + "\r", "valid"),
        (3, " " + good.replace(",", " ,\t", 3), "valid"),
        (4, "   \t ", "blank"),
        (5, "", "blank"),
        (6, "vendor_id,tpep_pickup_datetime,x", "header"),
        (7, "2,2022-01-02 03:04:05,2022-01-02 03:10:00", "field_count"),
        (8, good + ",extra", "field_count"),
        (9, good.replace("2022-01-02 03:04:05", "2022-02-30 03:04:05"), "bad_timestamp"),
        (10, good.replace("2022-01-02 03:04:05", "2022-01-02T03:04:05"), "bad_timestamp"),
        (11, good.replace(",7.5,", ",n/a,"), "bad_number"),
        (12, good.replace("2,2022", "2.0,2022", 1), "bad_number"),
        (13, good.replace(",7.5,", ",null,").replace(",N,", ",null,"), "valid"),
        (14, good + "x" * 3000, "bad_number"),
    ]
    df = spark.createDataFrame([(i, "f", text) for i, text, _ in samples], "line_id bigint, source_file string, line string")
    got = {r["line_id"]: r["outcome"] for r in lines.classify_trip_lines(df).collect()}
    assert got == {i: outcome for i, _, outcome in samples}
    parsed = {r["line_id"]: r for r in lines.parse_trip_lines(df).collect()}
    assert parsed[2]["tpep_dropoff_datetime"] == dt.datetime(2022, 1, 2, 3, 10, 0, 500000)
    assert parsed[3]["vendor_id"] == 2
    assert parsed[13]["fare_amount"] is None and parsed[13]["store_and_fwd_flag"] is None


def test_ingest_splits_every_line_once(spark, root, scratch):
    raw = spark.read.parquet(f"{root}/odd/trip_lines.parquet")
    parsed = lines.ingest_trip_lines(raw, f"{scratch}/ingest")
    rejected = lines.read_rejected(spark, f"{scratch}/ingest")
    assert rejected.where("line IS NULL OR reason IS NULL").count() == 0
    ids = [r[0] for r in parsed.select("line_id").union(rejected.select("line_id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in raw.select("line_id").collect())
    assert set(r[0] for r in rejected.select("reason").distinct().collect()) <= set(lines.OUTCOMES) - {"valid"}


def test_doubles_render_without_exponent_and_read_back(spark):
    values = [1e-5, 1.2345e25, 1e7, 12345678.9, 5e-324, -2.5e-4, 1.7976931348623157e308, 123.0, -0.0, 0.001, 1e21, 0.00123]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", lines._double_text(F.col("v")).alias("t")).collect():
        assert "E" not in r["t"] and "." in r["t"]
        assert float(r["t"]) == r["v"]
    assert [r["t"] for r in df.select(lines._double_text(F.col("v")).alias("t")).collect()][:4] == [
        "0.00001",
        "12345000000000000000000000.0",
        "10000000.0",
        "12345678.9",
    ]


def test_text_path_ignores_session_zone(spark):
    gap = at("2022-03-13", 2, 30, 0, 250000)
    df = trips_df(spark, [trip(tpep_pickup_datetime=gap)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        line = lines.export_trip_lines(df).collect()[0]["line"]
        back = lines.parse_trip_lines(
            spark.createDataFrame([(1, "f", line)], "line_id bigint, source_file string, line string")
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert line.split(",")[1] == "2022-03-13 02:30:00.250000"
    assert back["tpep_pickup_datetime"] == gap
