"""Session settings the reports rely on, and the shared working folder.

Reports compute calendar months and days in UTC, so the session time zone
is pinned. Adaptive execution stays on so that Spark re-plans joins from
runtime sizes (broadcasting only sides measured small) and splits skewed
partitions: in the order data one company holds about a tenth of all
orders and one product about a tenth of all lines.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REPORT_TIME_ZONE = "UTC"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": REPORT_TIME_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams keep their state on disk, so that it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Whole texts go to Python workers: few rows at a time keep the batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every report depends on; returns the session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints, ledgers and outputs.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset
    and Spark runs in local mode (tests, a laptop), a fresh folder is made
    and registered; on a real cluster an unset folder is an error, because
    a machine-local folder would not be visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            # DataFrame.checkpoint writes under the context's folder: register the named one.
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    path = f"{shared_folder(spark)}/{purpose}/{uuid.uuid4().hex}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The plain file-system path of ``path`` if it is local, else None."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path
