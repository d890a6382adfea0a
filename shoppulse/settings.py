"""Defaults shared by the jobs and the place where jobs keep their state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Business days are local days in this zone; any Spark zone id works.
LOCAL_TZ = "+08:00"

# Allowed lateness of the streaming daily-active job.

# Processing-time trigger of the streaming jobs.
TRIGGER = "5 seconds"


# Folders created for local sessions that run without spark.checkpoint.dir, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode (tests, a laptop), a fresh folder is created
    and recorded in the session; on a cluster an unset value is an error,
    because a machine-local folder would not survive a lost executor.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{conf.rstrip('/')}/rdd")
        return conf.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        path = tempfile.mkdtemp(prefix="shoppulse-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
        _LOCAL_ROOTS[app] = path
    return _LOCAL_ROOTS[app]


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the state root for one run of a job."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
