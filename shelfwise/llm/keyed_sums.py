"""Sums over lists of keys, whose values stand in a table that is too large to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import list_column
from .storage import stored

FREQUENT = 1 << 18


def keyed_sums(rows: DataFrame, values: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Replace the lists `keys` and `times` of each row by the sums of times x value over its keys.

    `values` has a long `key`, each once, a long `total` with the occurrences of that key in all
    rows, and long or double columns to be summed. Keys without a value count as 0, as do NULL
    lists.

    Keys that make up at least one in `frequent` of all occurrences number at most `frequent`, so
    they are sent to every task. No other key is frequent enough to overload one task, and only
    these are shuffled, once for each row that holds them.
    """
    columns = [c for c in values.columns if c not in ("key", "total")]
    kept = [c for c in rows.columns if c not in ("keys", "times")]
    whole = [values.schema[c].dataType.simpleString() == "bigint" for c in columns]
    occurrences = values.agg(F.sum("total")).first()[0] or 0
    common = values.where(F.col("total") * F.lit(frequent) >= F.lit(occurrences)).toPandas().sort_values("key")
    known = rows.sparkSession.sparkContext.broadcast((common["key"].to_numpy(), [common[c].to_numpy() for c in columns]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_keys, common_values = known.value
        for batch in batches:
            lists, times = batch.column("keys"), batch.column("times").flatten().to_numpy()
            keys = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())
            at = np.minimum(np.searchsorted(common_keys, keys), max(0, len(common_keys) - 1))
            found = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), dtype=bool)
            sums = []
            for own, exact in zip(common_values, whole):
                out = np.zeros(len(batch), dtype=np.int64 if exact else np.float64)
                np.add.at(out, row[found], own[at[found]] * times[found])
                sums.append(pa.array(out))
            ends = np.cumsum(np.bincount(row[~found], minlength=len(batch)))[:-1] if len(batch) else []
            rest = [list_column(np.split(part[~found], ends), pa.int64()) for part in (keys, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums, *rest], names=[*kept, *(f"_{c}" for c in columns), "_keys", "_times"])

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept] + [f"`_{c}` {values.schema[c].dataType.simpleString()}" for c in columns]
    partly = stored(rows.mapInArrow(summed, ", ".join([*kinds, "_keys array<long>", "_times array<long>"])).withColumn("_row", F.monotonically_increasing_id()))
    rare = partly.select("_row", F.explode(F.arrays_zip("_keys", "_times")).alias("_pair")).select("_row", F.col("_pair._keys").alias("key"), F.col("_pair._times").alias("_n"))
    rest = rare.join(values.drop("total"), "key").groupBy("_row").agg(*(F.sum(F.col(c) * F.col("_n")).alias(f"_rest_{c}") for c in columns))
    both = [(F.col(f"_{c}") + F.coalesce(F.col(f"_rest_{c}"), F.lit(0))).alias(c) for c in columns]
    return partly.drop("_keys", "_times").join(rest, "_row", "left").select(*kept, *both)
