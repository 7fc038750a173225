"""Session settings and the shared working folder.

Jobs never pick a machine-local scratch folder on their own: intermediate tables,
stream checkpoints and default report folders live under the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is absent (a laptop
or a test) is a fresh local folder created and registered as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "taxilens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume.

    The session time zone is UTC so that any timestamp with a zone that does get
    converted lands on the same wall clock everywhere; AQE coalesces small shuffle
    partitions and splits skewed ones (one pickup zone holds a tenth of all trips).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Stream state (running aggregates, seen rows) lives off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registering a fresh local one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application subfolder; its parent is the root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="taxilens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the shared root for this application: ``root/taxilens/<app>/<parts>``.

    ``unique=True`` appends a fresh id, for outputs that must not meet an earlier run's.
    """
    app = spark.sparkContext.applicationId
    pieces = [checkpoint_root(spark), "taxilens", app, *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(pieces)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging table), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
