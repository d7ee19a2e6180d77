"""Session-level helpers: shared scratch folders and the settings the jobs are tuned for.

Nothing here creates or reconfigures a session on import. Jobs that must write
intermediate or output data (stream checkpoints, round trips, job outputs) put it in
a fresh folder under the session's checkpoint directory, which on a cluster is a
shared file system every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for. Callers apply them when they build a session;
# the library never changes a running session's configuration.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Large inputs: read ~256 MB per task and aim post-shuffle partitions at the
    # same size; set spark.sql.shuffle.partitions to about input bytes / 256 MB and
    # let adaptive execution coalesce from there.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Running word counts keep a state entry per distinct word; RocksDB keeps that
    # state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "centwise", master: str | None = None) -> SparkSession:
    """A session with the recommended settings (or the running one, with them applied where allowed)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, as configured by spark.checkpoint.dir."""
    root = None
    sc = spark.sparkContext
    getter = getattr(sc, "getCheckpointDir", None)
    if getter is not None:
        root = getter()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
            # A local session is its own cluster: a folder on this machine is shared by all its tasks.
            return tempfile.mkdtemp(prefix="centwise-")
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint directory, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
