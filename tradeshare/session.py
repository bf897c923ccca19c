"""Spark session defaults and the shared folder for durable intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs at any scale: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion only when a side is
# measured small), ANSI arithmetic, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Upper-casing of product names uses the JVM's own Unicode case mapping
    # (as String.toUpperCase does) rather than loading ICU's tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "8g", **conf: str) -> SparkSession:
    """A session with the defaults above; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("tradeshare")
    base = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.driver.memory": driver_memory}
    for k, v in {**base, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    On a cluster this is ``spark.checkpoint.dir``, which the cluster sets to
    shared storage. A local session without that setting gets a temporary
    folder, once per session; a cluster session without it is an error,
    because its machines could not read each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    if not context.master.startswith("local[") and context.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tradeshare-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting lineage.

    Used between stages of long iterative or multi-stage plans so that a lost
    executor recomputes at most one stage and the plan the optimizer sees
    stays small.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
