"""Session settings and run folders shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse semantics rely on.

    All times are UTC: casts of text to timestamps, day extraction and the
    rendering of timestamps inside surrogate keys all follow the session
    zone, so it is pinned here rather than trusted.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for tables, checkpoints and stream state.

    It is the session's ``spark.checkpoint.dir``. Where that is unset, a local
    session takes a fresh local folder; on a cluster the executors could not
    share one, so the call fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="larder-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder of its own for one job run under the shared folder."""
    return f"{shared_folder(spark)}/larder/{label}-{uuid.uuid4().hex[:12]}"
