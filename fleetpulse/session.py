"""Spark session helpers and the shared work folder.

Jobs that write intermediate tables or cut lineage with ``checkpoint()``
put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster (HDFS, object store).
Only a local-mode session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; applied only to sessions built here.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition sizing: scan splits and post-shuffle partitions of about 128 MiB,
    # which fit executor memory and keep task counts manageable at any scale.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared place for work files.

    ``spark.checkpoint.dir`` is read from the session. When it is unset, a
    local-mode session gets a fresh private folder; any other master must
    name a shared folder, since executors cannot see a machine-local one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that work tables and checkpoints survive executor loss")
        root = tempfile.mkdtemp(prefix="fleetpulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply session settings inside the ``with`` block only."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Folders made inside each open ``temporary_work``, innermost last.
_temporary: list[list[str]] = []


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job, under the checkpoint root."""
    path = f"{checkpoint_root(spark).rstrip('/')}/fleetpulse-runs/{name}-{uuid.uuid4().hex[:12]}"
    if _temporary:
        _temporary[-1].append(path)
    return path


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders that are made inside the ``with`` block when it ends.

    Results that are needed longer must be stored before, in a folder made outside.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for folder in _temporary.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new work folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
