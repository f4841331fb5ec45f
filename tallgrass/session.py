"""Session construction and shared working folders."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast conversion, partition coalescing and skew-join splitting) and ANSI
# arithmetic so that bad casts fail instead of silently producing nulls.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A value inside a document may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state may outgrow the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tallgrass",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, leave ``master`` unset and pass cluster settings through
    ``conf`` (``spark.sql.shuffle.partitions``, ``spark.checkpoint.dir`` ...).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python need not have it installed."""
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tallgrass-package-')}/{package.name}", "zip",
                                  package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The session's setting wins. Only a local session without one (a test or a
    run on one machine) gets a private temporary folder; on a cluster a missing
    setting is an error, since a machine-local folder is not visible to the
    other executors and does not survive losing the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
        configured = tempfile.mkdtemp(prefix="tallgrass-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/runs/{name}-{uuid.uuid4().hex[:12]}"
