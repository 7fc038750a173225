"""Report CSV folders: one ordered part file with a header, overwritten on rerun.

Reports are small (one row per month, hour or day), so they are gathered into a
single partition by a shuffle and sorted there; the expensive work before that
stays fully parallel.  Nulls are written as the text ``null``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "null",
    "emptyValue": "",
    # Quotes are doubled, as other CSV readers expect.
    "escape": '"',
    # Zone names may start or end with spaces; keep them.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def one_ordered_part(report: DataFrame, order_by: list[str]) -> DataFrame:
    """``report`` gathered into one partition ordered by ``order_by``.

    An order that the report has of its own is then not computed: a global sort would run
    the report's last steps twice, once to sample its rows and once to sort them.
    """
    return report.repartition(1).sortWithinPartitions(*order_by)


def write_report_csv(
    report: DataFrame, path: str, order_by: list[str] | None, headers: dict[str, str] | None = None
) -> None:
    """Write ``report`` as one CSV part file ordered by ``order_by``; overwrite ``path``.

    ``order_by`` is None for a report that is one ordered partition already.
    ``headers`` renames columns in the header only (``{"month": "YYYY-MM"}``).
    """
    out = report if order_by is None else one_ordered_part(report, order_by)
    for column, header in (headers or {}).items():
        out = out.withColumnRenamed(column, header)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def deliver_report(
    report: DataFrame,
    paths: list[str],
    order_by: list[str],
    headers: dict[str, str] | None = None,
) -> int:
    """Write the same report to every path; returns its row count.

    The report is computed and ordered once and kept while it is written to each destination.
    A failed write raises, failing the job.
    """
    kept = one_ordered_part(report, order_by).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = kept.count()
        for path in paths:
            write_report_csv(kept, path, None, headers)
    finally:
        kept.unpersist()
    return rows


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report folder back with its declared schema (header names are ignored)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "true").option("multiLine", "true").csv(path)
