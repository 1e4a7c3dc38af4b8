"""Session settings and the shared folder that jobs write to.

Jobs cut lineage and publish tables under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor (HDFS,
S3, a shared mount), so results survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package at any scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove this application's checkpoint files once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running totals, redelivery dedup) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "campaignkit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster's ``spark.checkpoint.dir`` is used when set. Only a local-mode
    session without one gets a fresh temporary folder; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="campaignkit-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder, which is set up first if need be."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{ensure_checkpoint_dir(spark)}/campaignkit/{label}-{uuid.uuid4().hex[:12]}"
