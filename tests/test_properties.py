"""Randomized checks, each run as one Spark job over many generated rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from taxilens.functions.columns import rounded_share
from taxilens.plans import monthly
from taxilens.schema import LINE_FIELDS, TRIP_SCHEMA
from taxilens.sources import lines
from taxilens.sources.trips import scan_trips
from tests.compare import assert_same_rows


def test_share_matches_float32_and_exact_half_up(spark):
    rng = np.random.default_rng(5)
    totals = rng.integers(1, 200_000, size=20_000)
    counts = np.array([rng.integers(1, t + 1) for t in totals])
    pairs = list(zip(counts.tolist(), totals.tolist())) + [(1, 32), (7, 4000), (1, 8), (3, 8)]
    got = spark.createDataFrame(pairs, "n bigint, total bigint").select("n", "total", rounded_share("n", "total").alias("s")).collect()
    for r in got:
        q = np.float32(r["n"] * 100) / np.float32(r["total"])
        want = float(Decimal(float(q)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r["s"] == want, (r["n"], r["total"], r["s"], want)


def _random_value(rng: random.Random, dtype: str):
    if rng.random() < 0.1:
        return None
    if dtype == "bigint":
        return rng.choice([0, 1, 2, 265, -7, 2**40, rng.randint(-10**6, 10**6)])
    if dtype == "timestamp_ntz":
        base = dt.datetime(2021, 11, 1) + dt.timedelta(seconds=rng.randint(0, 120 * 86400))
        return base.replace(microsecond=rng.choice([0, 0, 5, 120000, 999999, rng.randint(0, 999999)]))
    if dtype == "string":
        # Fields are trimmed when parsed and split on commas, so text made only of
        # spaces, or holding a comma, cannot travel through a line unchanged.
        return rng.choice(["N", "Y", "", "x y"])
    return rng.choice(
        [
            float("nan"),
            -0.0,
            0.0,
            round(rng.uniform(-500, 500), 2),
            rng.uniform(-1e-6, 1e-6),
            rng.uniform(-1e25, 1e25),
            rng.random(),
            5e-324,
        ]
    )


def _exact(row) -> tuple:
    return tuple(repr(v) for v in row)


def test_export_parse_round_trip_on_random_rows(spark):
    rng = random.Random(9)
    types = {n: t.simpleString() for n, t in LINE_FIELDS}
    rows = []
    for i in range(3000):
        values = [_random_value(rng, types[n]) for n, _ in LINE_FIELDS]
        rows.append((*values, "trips_2022-01"))
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    exported = lines.export_trip_lines(df).withColumn("line_id", F.monotonically_increasing_id())
    parsed = lines.parse_trip_lines(exported)
    names = [n for n, _ in LINE_FIELDS]
    got = [tuple(r) for r in parsed.select(*names).collect()]
    want = [tuple(r) for r in df.select(*names).collect()]
    assert len(got) == len(want)
    # Exact equality, -0.0 and NaN included: compare through repr of every value.
    assert sorted(map(_exact, got)) == sorted(map(_exact, want))


def test_sql_and_dataframe_reports_agree_without_zero_denominators(spark, root):
    trips = scan_trips(spark, [f"{root}/odd/trip_records.parquet"]).where(
        ~F.coalesce(F.col("total_amount") - F.col("tolls_amount") == 0, F.lit(False))
    )
    a = [tuple(r) for r in monthly.monthly_tip_report(trips).collect()]
    b = [tuple(r) for r in monthly.monthly_tip_report_sql(trips).collect()]
    assert [x[0] for x in a] == [x[0] for x in b] and [x[2] for x in a] == [x[2] for x in b]
    assert all(math.isclose(x[1], y[1], rel_tol=1e-12) for x, y in zip(a, b))
    assert_same_rows(a, b, "q1 vs q1s")
