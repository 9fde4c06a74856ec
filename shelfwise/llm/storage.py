"""Intermediate tables in storage that every executor and the driver share."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder; on a cluster a missing setting
    is an error, because executors cannot see each other's local disks.
    """
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to storage that all executors share")
    folder = "file://" + tempfile.mkdtemp(prefix="corpus-")
    spark.conf.set(CHECKPOINT_DIR, folder)
    return folder


def stored(frame: DataFrame, narrow: bool = False) -> DataFrame:
    """Write a table once and read it back: later steps neither recompute it nor lose it with an executor.

    `narrow` is for tables of a few numbers a row, which need a sixteenth of the usual partitions.
    Python functions in its plan get at most 8 MB of rows at a time, as Spark's usual 10,000 whole
    texts would take much memory in each task.
    """
    if narrow:
        frame = frame.coalesce(max(1, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 16))
    path = f"{shared_folder(frame.sparkSession)}/{uuid4().hex}"
    conf = frame.sparkSession.conf
    before = conf.get(BATCH_BYTES)
    conf.set(BATCH_BYTES, str(8 << 20))
    try:
        frame.write.parquet(path)
    finally:
        conf.set(BATCH_BYTES, before)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sample(frame: DataFrame, rows: int, seed: int = 1) -> pd.DataFrame:
    """At most `rows` rows, drawn evenly from the whole table, on the driver.

    Tasks draw with a chance that follows from the number of rows, so together they never send much
    more than is kept, however many they are.
    """
    chance = min(1.0, rows / max(1, frame.count()))
    return frame.where(F.rand(seed) < F.lit(chance)).toPandas().head(rows)
