"""Session settings and the shared work folder.

Jobs that write tables (staging loads, star builds, streams, increments) keep them under a
folder on shared storage. That folder is the cluster's ``spark.checkpoint.dir``; only a
local session without one gets a fresh temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session for these jobs should carry. Adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time; skew-join splitting is the safety net
# behind the explicit salting the jobs do themselves.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # Streams keep every window, session and seen row (nothing is dropped as late), so their
    # state lives in RocksDB on local disk, checkpointed to shared storage, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "listening-warehouse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings and the UI switched off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written job tables.

    Reads the session's checkpoint directory. A local session without one gets a new
    temporary folder (set as its checkpoint directory); a cluster session without one is an
    error, because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that written "
            "tables and checkpoints survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listening-warehouse-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, into a fresh folder under the checkpoint root, and read from there."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
