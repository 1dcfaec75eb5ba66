"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

PINNED = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def build_session(master: str | None = None, app_name: str = "contrail",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way every job expects.

    All times in the data are UTC, so the session time zone is pinned to UTC.
    Adaptive execution stays on so shuffle partitions coalesce and skewed
    joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config(map=PINNED)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def pin_settings(spark: SparkSession) -> None:
    """Pin the session settings that results depend on.

    Request and broker times are UTC, and JSON objects may repeat a key (the last value counts).
    """
    for name, value in PINNED.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and stream checkpoints.

    The folder is the cluster's ``spark.checkpoint.dir``. When it is unset (a
    local session, as in tests) a private folder is created and registered, so
    later calls in the same session agree. On a cluster an unset checkpoint
    directory is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="contrail-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"
