"""Monthly trip files: read by path, typed by name, unioned by name.

Each monthly file is read on its own so that a missing column is reported with
the file that lacks it.  Columns are resolved by name (never by position) and
cast to the declared types; any extra columns travel along, because the NaN test
of the cleaning step looks at every floating column, named or not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.schema import TRIP_FIELDS


class MissingColumnError(ValueError):
    """A trip file lacks a column the jobs need."""


# Column names of the public monthly files, in lower case, where they differ.
PUBLIC_NAMES = {"vendor_id": "vendorid", "ratecode_id": "ratecodeid", "pu_location_id": "pulocationid", "do_location_id": "dolocationid"}


def typed_trips(df: DataFrame, source: str = "trip table") -> DataFrame:
    """Cast the declared columns by name; keep extra columns after them, unchanged.

    The names of the public monthly files are accepted too.  Without a ``source_file``
    column, rows carry the name of the file or folder in ``source``.
    """
    present = {c.lower(): c for c in df.columns}
    for name, public in PUBLIC_NAMES.items():
        if name not in present and public in present:
            df = df.withColumnRenamed(present.pop(public), name)
            present[name] = name
    if "source_file" not in present:
        df = df.withColumn("source_file", F.lit(source.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")))
        present["source_file"] = "source_file"
    missing = [name for name, _ in TRIP_FIELDS if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    declared = [F.col(present[name.lower()]).cast(dtype).alias(name) for name, dtype in TRIP_FIELDS]
    names = {name.lower() for name, _ in TRIP_FIELDS}
    extras = [F.col(c) for c in df.columns if c.lower() not in names]
    return df.select(*declared, *extras)


def union_monthly_trips(months: list[DataFrame]) -> DataFrame:
    """Concatenate monthly tables by column name, keeping repeated rows."""
    if not months:
        raise ValueError("no trip files given")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), months)


def scan_trips(spark: SparkSession, paths: list[str] | str, row_ids: bool = False) -> DataFrame:
    """Read each monthly trip file by path, type its columns, and union them.

    Parquet is the storage format; a path may be a single file or a folder of
    parts.  Footers are read for the schema only, so this is cheap on the driver.
    ``row_ids`` adds ``row_id``, a hash of each row's file name and position.
    """
    if isinstance(paths, str):
        paths = [paths]
    months = [spark.read.parquet(p) for p in paths]
    if row_ids:
        place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        months = [month.withColumn("row_id", place) for month in months]
    return union_monthly_trips([typed_trips(month, p) for month, p in zip(months, paths)])
