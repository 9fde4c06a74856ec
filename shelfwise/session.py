"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI arithmetic, UTC dates, and adaptive query
# execution so that shuffle partitions are coalesced and skewed join
# partitions are split at run time.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# How much stored data one task takes, unless the session says otherwise. Rows of
# repeated texts and numbers need some twenty times their stored size once a
# task groups them, so Spark's own sizes let a task's memory grow with the tables.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def build_session(master: str | None = None, app_name: str = "shelfwise", **extra: str) -> SparkSession:
    """A session with the settings above; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **TASK_SIZES, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings above to an existing session, which keeps task sizes of its own."""
    chosen = spark.conf.getAll
    sizes = {key: value for key, value in TASK_SIZES.items() if key not in chosen}
    for key, value in {**SESSION_SETTINGS, **sizes}.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings of an existing session cannot change; keep them.
            pass


def warehouse_root(spark: SparkSession) -> str:
    """Folder for stored tables: the session's SQL warehouse folder.

    Where nobody sets it, Spark takes a folder in the directory that its driver
    started in, which executors on other machines cannot see. On a cluster the
    tables then go to the shared folder that spark.checkpoint.dir names.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    master = spark.sparkContext.master
    # The program may have changed its directory since, but Spark's process has not.
    jvm = getattr(spark.sparkContext, "_jvm", None)
    started_in = [os.getcwd()] + ([jvm.System.getProperty("user.dir")] if jvm else [])
    own = [os.path.join(d, "spark-warehouse") for d in started_in]
    one_process = master == "local" or master.startswith("local[")
    if not one_process and folder.removeprefix("file:").replace("//", "") in own:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if shared:
            folder = shared.rstrip("/")
        elif not master.startswith("local"):
            raise ValueError("set spark.sql.warehouse.dir or spark.checkpoint.dir to storage that all executors share")
    return f"{folder}/shelfwise"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream progress.

    Uses the folder the cluster names in spark.checkpoint.dir. Only when it is
    unset is a folder under the warehouse chosen and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        root = warehouse_root(spark) + "/_checkpoints"
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
