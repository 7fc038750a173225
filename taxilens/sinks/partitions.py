"""Parquet tables partitioned by columns of few values, such as a row's status."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: A task keeps up to so many partitions' files open; rows of further partitions are sorted first.
OPEN_FILES = 8
_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitions(df: DataFrame, path: str, columns: list[str], **options: str) -> None:
    """Overwrite the table at ``path`` by ``df``, in one pass and partitioned by ``columns``.

    Spark sorts a task's rows by partition before it writes them, which holds all of them in
    memory.  With a file open for each partition they are written as they come.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SETTING)
    conf.set(_SETTING, str(max(OPEN_FILES, int(before))))
    try:
        df.write.mode("overwrite").options(**options).partitionBy(*columns).parquet(path)
    finally:
        conf.set(_SETTING, before)
