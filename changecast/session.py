"""Spark session settings and the shared working folder of a job.

Jobs cut long lineages and keep their intermediate and output tables under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC times, adaptive execution with skew
# handling, a top-k window limit wide enough for the 5000-file cap, and
# repeated JSON object keys read as the last one given.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


# State store of stateful streams: RocksDB keeps state on executor disk rather
# than the JVM heap, and changelog checkpoints upload only each batch's changes
# to the checkpoint folder.
DISK_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "changecast", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime settings of ``SESSION_CONF`` on an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a new private folder is made and registered; on a cluster an unset
    folder is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="changecast-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, under the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    return os.path.join(root, "changecast", f"{name}-{uuid.uuid4().hex[:12]}")


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB, unless the session names its own store.

    A restarted query keeps the store its checkpoint was written with.
    """
    for key, value in DISK_STATE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Give stateful streams started inside two state partitions per core, unless the session has fewer shuffle partitions.

    Every batch opens and commits the stores of every partition, however few rows it brings.  A restarted query keeps the
    number that its checkpoint was written with.
    """
    use_disk_state(spark)
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)
