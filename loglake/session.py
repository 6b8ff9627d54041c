"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every loglake session relies on: UTC session zone (zone-less event
# times are read as UTC), adaptive execution for skewed keys and partition
# coalescing, and the key-dedup policy for JSON maps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str | None = None, app_name: str = "loglake", **extra: str) -> SparkSession:
    """Create (or reuse) a session with loglake's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings loglake relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local session without one gets a fresh temporary folder; a cluster session
    must name a shared folder, since executors cannot see a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglake-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, resolving that folder first.

    Cuts the lineage, so a lost executor recomputes from the checkpoint files
    instead of from the whole plan (or from files a job is replacing).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/loglake/{name}-{uuid.uuid4().hex[:12]}"
