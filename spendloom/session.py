"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC timestamps and runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master``, ``spark-submit`` decides where the session runs; outside
    of it, all cores of this machine do.
    """
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    builder = SparkSession.builder.appName("spendloom").config("spark.ui.enabled", "false")
    if master or not submitted:
        builder = builder.master(master or "local[*]")
    if shuffle_partitions or not submitted:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Dates and timestamps are read and written in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  When it
    is unset and the session runs in local mode (tests, a laptop), a fresh
    folder is made and registered; on a cluster without it the job stops,
    since a machine-local folder would not be visible to the executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; written tables go there"
            )
        path = tempfile.mkdtemp(prefix="spendloom-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder below the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), "spendloom", kind, uuid.uuid4().hex)
