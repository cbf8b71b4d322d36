"""Session helpers: building a session and locating the shared work folder.

Jobs write side outputs (cleaned files, reports, models) below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so it survives the loss of any one of them; a machine-local
temporary folder would not.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "lodgeflow", **conf) -> SparkSession:
    """A session with the settings the jobs expect: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (raises when unset)."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder; its own scratch folder is shared by all its tasks.
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="lodgeflow-"))
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        spark.sparkContext.setCheckpointDir(fallback)
        path = spark.sparkContext.getCheckpointDir()
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lodgeflow/runs/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared root, for outputs reused across runs."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "lodgeflow", *parts])
