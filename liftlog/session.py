"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Times are stored without a zone and hold UTC; days and weeks are UTC days.
SESSION_TIME_ZONE = "UTC"


def ensure_session_defaults(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on.

    The UTC session zone makes text with an offset parse to UTC instants and
    calendar days fall on UTC midnight. Adaptive execution re-plans joins at
    run time: a per-exercise statistics table is broadcast only when its
    measured size is under the adaptive broadcast threshold, and skewed join
    partitions are split. The tables compress to a tenth of their size in memory
    or less, so tasks get smaller parts of them than Spark's defaults: a task
    can then sort its rows without spilling them.
    """
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.files.maxPartitionBytes", "16m")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach.
    Only a local session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write working tables"
            )
        root = tempfile.mkdtemp(prefix="liftlog-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/liftlog/{purpose}-{uuid.uuid4().hex[:12]}"
