"""Sources, idempotent batch sinks and a run-to-exhaustion helper for the streams.

Every stream keeps its progress in a checkpoint folder, so a restart neither loses
nor repeats input.  Results are published from ``foreachBatch``:

* running aggregates use ``complete`` output and each batch overwrites the small
  result table with the whole current state (periods x zones at most), so a
  replayed batch rewrites the same table;
* row streams write each batch into its own ``batch_id`` partition with dynamic
  partition overwrite, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilens.schema import TRIP_SCHEMA
from taxilens.sinks.partitions import write_partitions


def table_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Folder and name pattern under which a table's files arrive: its own folder, or one file beside others."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path.toString(), None) if system.getFileStatus(path).isDirectory() else (folder, table)


def trip_stream(spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip rows arriving as Parquet files in ``folder`` (optionally only files matching ``file_pattern``)."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip text lines (``line_id, source_file, line``) arriving as Parquet files."""
    reader = spark.readStream.schema("line_id bigint, source_file string, line string")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def overwrite_table(path: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A batch function that publishes the whole current result to ``path``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(path)

    return publish


def append_batch(batch: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows idempotently: its ``batch_id`` partition is replaced."""
    columns = ["batch_id", *(partition_by or [])]
    write_partitions(batch.withColumn("batch_id", F.lit(batch_id)), path, columns, partitionOverwriteMode="dynamic")


def start(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    """Start a query; ``once`` processes everything available (in several batches if needed) and stops."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
