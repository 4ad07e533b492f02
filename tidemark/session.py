"""Session settings the warehouse relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. UTC makes date keys independent of the machine;
# AQE coalesces small shuffles, splits skewed join partitions and turns joins
# with a small measured side into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

# Streaming state (seen event ids, running counts) lives in RocksDB on local
# disk instead of the executor heap, so a week of ids fits at any volume.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``RECOMMENDED_CONF`` to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def configure_streaming(spark: SparkSession) -> SparkSession:
    """``configure`` plus the state store of ``STREAMING_CONF``.

    A query records its state store in its checkpoint, so this must be set
    before a query first starts.
    """
    configure(spark)
    for key, value in STREAMING_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts below it, so
    every executor sees the same files. A session in local mode without the
    setting gets a fresh scratch folder (one machine is all its executors);
    on a cluster the setting is required.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
