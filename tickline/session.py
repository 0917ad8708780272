"""Session construction and the shared work folder for sinks and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# coalescing of shuffle partitions and skew-join splitting), Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication keys, running aggregates) can outgrow
    # executor memory on a large deployment; RocksDB keeps it on local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tickline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the pipeline's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, stream checkpoints and lineage cuts.

    On a cluster this is ``spark.checkpoint.dir``, which names storage every
    executor can reach. Only when the session has none (a local run or a test)
    is a private temporary folder created and installed as the checkpoint dir;
    a cluster without one gets an error, as executors cannot share such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local") or "cluster" in spark.conf.get("spark.master", ""):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="tickline-")
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
