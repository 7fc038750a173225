"""Jobs over whole trip rows hold no more of them in a task than they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from taxilens.plans import quality
from taxilens.sinks import partitions
from taxilens.streaming import reports as streams
from taxilens.streaming.runner import run_to_end, trip_stream
from tests.trips import at, trip, trips_df


SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture()
def open_files(monkeypatch):
    """How many files a task could keep open at each Parquet write."""
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        seen.append(int(self._spark.conf.get(SETTING)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


def test_rows_are_counted_after_they_are_dealt(spark):
    repeated = quality.duplicate_trip_rows(trips_df(spark, [trip(), trip(), trip(vendor_id=2)]))
    plan = repeated._jdf.queryExecution().executedPlan().toString()
    counted, read = plan.split("Exchange", 1)
    assert "HashAggregate" in counted and "HashAggregate" not in read
    assert [(row["vendor_id"], row["copies"]) for row in repeated.collect()] == [(1, 2)]


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_A_TASK", 2)
    rows = [trip(vendor_id=i % 50) for i in range(60)]
    repeated = quality.duplicate_trip_rows(trips_df(spark, rows))
    assert "REPARTITION_BY_NUM" in (plan := repeated._jdf.queryExecution().executedPlan().toString()) and ", 30)" in plan
    assert sorted((row["vendor_id"], row["copies"]) for row in repeated.collect()) == [(i, 2) for i in range(10)]


def test_rows_are_split_without_sorting_them(spark, scratch, open_files):
    before = spark.conf.get(SETTING)
    trips = trips_df(spark, [trip(), trip(fare_amount=None), trip(tpep_pickup_datetime=at("2020-01-01"))])
    found = quality.quarantine_trips(trips, f"{scratch}/q")
    assert sorted(row["reasons"][0] for row in found.collect()) == ["null_measure", "out_of_period"]
    assert spark.read.parquet(f"{scratch}/q").count() == 3
    assert open_files == [partitions.OPEN_FILES]
    assert spark.conf.get(SETTING) == before


def test_arriving_rows_are_split_without_sorting_them(spark, scratch, open_files):
    trips_df(spark, [trip(), trip(fare_amount=None)]).coalesce(1).write.format("parquet").save(f"{scratch}/in")
    run_to_end(streams.quarantine_trips(trip_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/progress"))
    assert sorted(row["status"] for row in spark.read.parquet(f"{scratch}/out").collect()) == ["clean", "quarantine"]
    assert open_files == [partitions.OPEN_FILES]


def test_more_partitions_than_open_files(spark, scratch):
    rows = spark.range(1000).select("id", (F.col("id") % 30).alias("part"))
    partitions.write_partitions(rows.coalesce(1), f"{scratch}/p", ["part"])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/p").collect())) == sorted(map(tuple, rows.collect()))
