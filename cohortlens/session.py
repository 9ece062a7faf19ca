"""Session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Dates are UTC calendar days: pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Temporary shared folder per local application, made on first use.
_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stored tables, ledgers and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Jobs that store tables need it; set it when building the session. A
    local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would be wrong, so it raises instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="cohortlens-")
        path = _LOCAL_FALLBACK[app]
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "stored tables, ledgers and stream checkpoints live under it"
        )
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{kind}-{uuid.uuid4().hex[:12]}")


def settled(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and stored in the cluster's checkpoint folder.

    Unlike a cache, the stored rows outlive the executors that computed them.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()
