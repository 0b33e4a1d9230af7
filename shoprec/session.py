"""Session settings and the shared work folder.

Jobs that write intermediate tables, models or stream checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that lost
executors or a restarted driver find them again.  A fresh sub-folder is taken for
every run, so nothing ever has to be deleted, unless the caller names the folder for a
job's outputs: then the next run replaces or continues them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC days, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (running counts with no watermark) lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoprec") -> SparkSession:
    """A local session with the settings the jobs expect (for tests, benchmarks and scripts)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("SHOPREC_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only on a local master.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) and shared by
    all executors; a machine-local temporary folder would be lost with its machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="shoprec-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of ``name``."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str, out_root: str | None = None) -> str:
    """The folder for a job's outputs: ``name`` under ``out_root``, or a new one when no root is given."""
    return f"{out_root.rstrip('/')}/{name}" if out_root else work_dir(spark, name)


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, as the stored timestamps and day boundaries are UTC.

    Day arithmetic does not depend on it; it only fixes how timestamps are shown and
    written.  Writes that replace partitions ask for dynamic overwrite themselves.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
