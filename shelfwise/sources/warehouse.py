"""Stored tables: versions in Parquet folders under one root.

Replacing a table writes a new version beside the old ones. Readers take the
newest complete version, so they never see a partial table, several jobs can
replace a table at the same time, and results that still read an older version
stay readable. Old versions can be expired once nothing reads them, and views
follow their table from one version to the next. The rows written are counted with an observation on the write itself, not a second pass.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# Outputs estimated below this size are rebalanced before writing, so that a
# small table inherits no single-file layout from a single-file input. Larger
# outputs already arrive in many partitions and are written as they are.
REBALANCE_BELOW_BYTES = 1 << 30


# Views that follow stored tables, by session, root and table; and the versions that this process wrote.
_VIEWS: dict[tuple[str, str, str], dict[str, Callable[[DataFrame], DataFrame]]] = {}
_WRITTEN: set[str] = set()


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for df, from file sizes and column widths; runs nothing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def balanced_for_write(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """df with a rebalance hint where it pays: adaptive execution then picks even partitions.

    A partitioned table is always rebalanced by its partition columns, so
    each partition gets a few files rather than one per task; an
    unpartitioned one only when it is small.
    """
    if df.isStreaming:
        return df
    if partition_by:
        return df.hint("rebalance", *partition_by)
    if estimated_bytes(df) > REBALANCE_BELOW_BYTES:
        return df
    return df.hint("rebalance")


class Warehouse:
    """Named Parquet tables under a root folder (a shared file system path on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_counts: dict[str, int] = {}

    def _file(self, path: str):
        """A path and its file system, which may be any that Spark can read."""
        file = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return file, file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[str]:
        """Folders of the complete versions of a table, oldest first."""
        folder, fs = self._file(f"{self.root}/{name}")
        if not fs.exists(folder):
            return []
        found = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith("v-"))
        paths = [f"{self.root}/{name}/{v}" for v in found]
        return [p for p in paths if fs.exists(self._file(f"{p}/_SUCCESS")[0])]

    def new_version(self, name: str, dated: dt.datetime | None = None) -> str:
        """A fresh folder for the next version, dated now if not told otherwise; it counts once it holds a _SUCCESS file."""
        moment = time.time_ns() if dated is None else int(dated.timestamp() * 1_000_000) * 1000
        folder = f"{self.root}/{name}/v-{moment:020d}-{uuid.uuid4().hex[:8]}"
        _WRITTEN.add(folder)
        return folder

    @staticmethod
    def written_at(version: str) -> dt.datetime:
        """The date of a version, in UTC."""
        moment = int(version.rsplit("/v-", 1)[1].split("-")[0])
        return dt.datetime.fromtimestamp(moment // 1000 // 1_000_000, dt.timezone.utc).replace(microsecond=moment // 1000 % 1_000_000)

    def expire(self, name: str, keep: int = 3, days: float = 180) -> list[str]:
        """Delete old versions of a table that this process wrote; the versions left, oldest first.

        The newest `keep` versions stay, at least one, and so do those dated at most `days` before the
        newest. Readers of a deleted version fail, so `days` should exceed the longest job. Versions
        that other processes wrote are left to them.
        """
        versions = self.versions(name)
        if not versions:
            return []
        oldest = self.written_at(versions[-1]) - dt.timedelta(days=days)
        for version in versions[: -max(1, keep)]:
            if self.written_at(version) < oldest and version in _WRITTEN:
                folder, fs = self._file(version)
                fs.delete(folder, True)
                _WRITTEN.discard(version)
        return self.versions(name)

    def complete(self, version: str) -> None:
        """Mark a version complete that Spark's file committer did not write."""
        file, fs = self._file(f"{version}/_SUCCESS")
        fs.create(file, True).close()

    def path(self, name: str) -> str:
        """The newest version of a table, or the folder that a stream keeps it in."""
        return (self.versions(name) or [f"{self.root}/{name}"])[-1]

    def exists(self, name: str) -> bool:
        file, fs = self._file(f"{self.path(name)}/_SUCCESS")
        return fs.exists(file)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              rebalance: bool = True, dated: dt.datetime | None = None, **counts) -> int:
        """Write a new version of the table and return the number of rows written.

        With rebalance, a small output is evened out first (see
        balanced_for_write); pass False for output that an aggregation has
        just shuffled. Extra keyword arguments name boolean columns to count
        on the way (name=condition); their counts are in self.last_counts
        afterwards.
        """
        obs = Observation(f"write_{name}")
        extra = [F.count_if(cond).alias(key) for key, cond in counts.items()]
        shaped = balanced_for_write(df, partition_by) if rebalance else df
        observed = shaped.observe(obs, F.count(F.lit(1)).alias("rows"), *extra)
        writer = observed.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.new_version(name, dated))
        metrics = obs.get
        for view, select in _VIEWS.get(self._views_of(name), {}).items():
            publish_view(select(self.read(name)), view)
        self.last_counts = {key: int(metrics[key]) for key in counts}
        return int(metrics["rows"])

    def _views_of(self, name: str) -> tuple[str, str, str]:
        return self.spark.sparkContext.applicationId + str(id(self.spark)), self.root, name

    def publish(self, view: str, name: str, select: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Publish a view of a stored table; later writes of the table in this session renew it."""
        _VIEWS.setdefault(self._views_of(name), {})[view] = select
        return publish_view(select(self.read(name)), view)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, columns: list[str] | tuple[str, ...] | None = None, schema=None) -> DataFrame:
        """Read a stored table; with columns, in that order (partition columns come last otherwise).

        A schema fixes the column types, partition columns included, instead
        of inferring them from folder names.
        """
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        df = reader.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def export_csv(self, df: DataFrame, name: str, order: list[str] | None = None) -> str:
        """Write df as CSV with a header row and no row index; returns the folder of part files.

        With `order`, the files, read by name, hold the rows in the order of these columns. Each task
        sorts one range of them.

        Text is written byte for byte: Spark's CSV writer trims surrounding
        blanks unless told not to, and labels such as ' Holiday ' must survive.
        """
        target = self.new_version(f"export/{name}")
        if order:
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        (
            df.write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(target)
        )
        return target


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish df as a session view, so SQL users can query it by name."""
    df.createOrReplaceTempView(name)
    return df
