"""Session helpers: a local session for scripts and tests, and the shared work area."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here is written against: UTC event time, ANSI casts that fail
# on bad input, adaptive execution so shuffle partition counts follow the data, and
# session windows on streams merged within each input partition before the shuffle
# (a driver with a third of all events then ships one row per session, not per event).
# Stream state (join buffers, dedupe keys, open windows and sessions) lives in RocksDB
# off the JVM heap, and each micro-batch checkpoints only its changes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the session has none configured.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tripstack")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings of SESSION_DEFAULTS to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stream sinks, lineage cuts and default job outputs all go
    below it, so that they survive the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for outputs and checkpoints")
    return path


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path below the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/tripstack/{name}-{uuid.uuid4().hex[:12]}"
