"""Session helpers: a local session for development and the shared work folder.

Jobs that keep state (history, outbox, stream checkpoints) place it under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so a lost executor never takes state with it.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "slipwatch") -> SparkSession:
    """A local session configured like the production one, for tests and development."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir cannot change in a running session; the context's folder can.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder for one job run under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{checkpoint_root(spark)}/slipwatch/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


# DataFrames this library persisted, so a long-running job can release them after each unit of work.
_CACHED: list = []


def cache(df, level=None):
    """Persist ``df`` and remember it, so ``release_cached`` can unpersist it later."""
    from pyspark import StorageLevel

    out = df.persist(level or StorageLevel.MEMORY_AND_DISK)
    _CACHED.append(out)
    return out


def release_cached() -> None:
    """Unpersist every DataFrame persisted through ``cache`` (for example after a micro-batch)."""
    while _CACHED:
        _CACHED.pop().unpersist()
