"""The command-line entry point publishes a report folder."""

from __future__ import annotations

import glob

import pytest

from taxilens.__main__ import _parser


def test_arguments_are_parsed():
    args = _parser().parse_args(["all-reports", "--trips", "a", "b", "--zones", "z.csv", "--out", "r1", "r2"])
    assert args.trips == ["a", "b"] and args.out == ["r1", "r2"]
    with pytest.raises(SystemExit):
        _parser().parse_args(["report", "not_a_report", "--trips", "a", "--zones", "z", "--out", "o"])


def test_report_command_writes_one_ordered_file(spark, root, scratch):
    from taxilens.__main__ import main

    data = f"{root}/sf0.001"
    out = f"{scratch}/monthly"
    main(["report", "monthly_tip_report", "--trips", f"{data}/trip_records.parquet", "--zones", f"{data}/taxi_zones.parquet", "--out", out])
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "YYYY-MM,tip_percentage,trips_number"
    assert [line.split(",")[0] for line in lines[1:]] == ["2021-12", "2022-1", "2022-2"]
    assert spark.range(1).count() == 1
