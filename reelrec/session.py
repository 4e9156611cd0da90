"""Session helpers: where jobs keep their durable intermediate state."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "reelrec"
# Bumped whenever stored intermediate results are derived differently, so
# outputs written by an earlier version of the library are never reused.
LAYOUT_VERSION = 7


def build_local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "reelrec") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, ``spark.checkpoint.dir``.

    The configured folder itself is used (not the per-application subfolder
    Spark creates inside it), so streaming checkpoints, stores and saved
    models survive a restart of the application.  Only when nothing is
    configured in a session without executors of their own, a fresh private folder is created
    and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrec-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Folder under the checkpoint root where jobs keep stores, models and state."""
    return f"{checkpoint_root(spark)}/{_PACKAGE_FOLDER}/v{LAYOUT_VERSION}"


def input_key(data_dir: str) -> str:
    """Short stable key naming one input folder inside the work folder."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Durable folder of one job over one input folder."""
    return f"{work_dir(spark)}/{job}/{input_key(data_dir)}"
