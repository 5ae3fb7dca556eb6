"""Session settings and the location of job state.

Jobs keep their snapshots in a shared folder so that any executor (and a
restarted driver) can read them: the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for the naive feed
# timestamps, ANSI arithmetic so that decimal overflow raises, and adaptive
# execution so that skewed join keys (one stock code carries ~10% of lines)
# are split at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_job_conf(spark: SparkSession) -> None:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and development runs (UI off, no ports)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cartwheel")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.autoBroadcastJoinThreshold", str(16 * 1024 * 1024))
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, ``spark.checkpoint.dir``.

    A local session without that setting gets a folder on this machine; on a
    cluster, where executors could not see it, that is an error.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not context.getCheckpointDir():
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(os.path.join(tempfile.gettempdir(), "cartwheel-checkpoints"))
    # Spark puts a new folder under the one it was given.
    return os.path.dirname(context.getCheckpointDir().rstrip("/"))


def state_root(spark: SparkSession, feed_dir: str) -> str:
    """Folder for what is built from the feeds in ``feed_dir``, named after that place."""
    return f"{shared_dir(spark)}/cartwheel-state/{hashlib.sha256(feed_dir.rstrip('/').encode()).hexdigest()[:16]}"
