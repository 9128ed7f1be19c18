"""Spark session helpers shared by the command line and the tests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Settings for a single-machine session (tests, timing runs); a cluster sets its own.
LOCAL_CONF = {
    "spark.driver.memory": "12g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "actigrid", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC clock, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    local = {}
    if master:
        builder = builder.master(master)
        local = LOCAL_CONF if master.startswith("local") else {}
    for k, v in {**DEFAULT_CONF, **local, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: ``spark.checkpoint.dir``.

    On a cluster the session must name it. A local-mode session without one (tests,
    single-machine runs) gets a fresh private folder, installed in the session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
    import tempfile

    folder = tempfile.mkdtemp(prefix="actigrid-state-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint root and continue from the written copy.

    Used on run-level intermediates that several branches of a job read: they are
    computed once, later stages re-read them instead of recomputing them after a lost
    executor, and the plans built on top stay short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, in the folder that driver and executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
