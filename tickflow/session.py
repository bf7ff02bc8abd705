"""Session settings and the shared working folder.

Jobs that cut lineage or keep streaming state write below the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared storage; it
is read from the session and never invented there. Only a local session that
has no such folder gets a fresh temporary one, which is what tests rely on.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and coalesces
# partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap) unless another store was chosen.

    Sliding windows keep one state row per open window and key; the default
    in-memory store would hold all of them on the heap. Applies to queries
    started afterwards with new checkpoints.
    """
    current = spark.conf.get(STATE_STORE_PROVIDER, None)
    if current is None or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def build_session(master: str = "local[*]", app_name: str = "tickflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the context's checkpoint folder or ``spark.checkpoint.dir``. A local
    session without one gets a new temporary folder; a cluster session without
    one is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    local = tempfile.mkdtemp(prefix="tickflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tickflow", name, uuid.uuid4().hex)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where one expensive intermediate (such as the enriched lines) feeds
    several outputs: it is computed once, and lost executors re-read it
    instead of recomputing its whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
