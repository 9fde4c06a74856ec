"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of the fact rows makes one task do a third of the work. Here the keys
that hold more than a small share of all rows are found first with a cheap,
map-side-combined count; rows of those keys are spread over several salt
buckets, and the matching rows of the other side are copied once per bucket.
At most 1 / share keys can hold that share, so the list of hot keys and the
extra copies are bounded whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key with at least this share of all rows is spread over several tasks.
HOT_SHARE = 0.001

_BUCKETS = "_salt_buckets"
_SALT = "_salt"


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_SHARE) -> DataFrame:
    """Non-NULL keys with at least that share of df's rows, and the salt buckets each should get.

    The result has at most 1 / share rows and is held by the driver.
    """
    seen = Observation()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_BUCKETS)).observe(seen, F.sum(_BUCKETS).alias("rows"))
    largest = counts.orderBy(F.desc(_BUCKETS)).limit(int(1 / share) + 1).collect()
    part = (seen.get["rows"] or 0) * share
    hot = [(*row[:-1], -int(-row[-1] // part)) for row in largest if row[-1] >= part and None not in row]
    fields = [df.schema[k] for k in keys]
    return df.sparkSession.createDataFrame(hot, T.StructType([*fields, T.StructField(_BUCKETS, T.LongType())]))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    share: float | None = HOT_SHARE,
    hot: DataFrame | None = None,
) -> DataFrame:
    """left LEFT JOIN right on equal keys, with hot left keys split across tasks.

    right must hold at most one row per key (it is an aggregate), so the
    result has exactly one row per left row. NULL keys never match; their
    rows are spread as well.

    hot, when given, is a table from hot_keys (computed earlier, for example
    from stored history, which is how a stream gets one); otherwise the hot
    keys are counted from left when share is set. With neither, no counting
    pass is made and the join is a plain one.
    """
    if hot is None:
        if share is None or left.isStreaming:
            return left.join(right, keys, "left")
        hot = hot_keys(left, keys, share)
    hot_side = F.broadcast(hot)

    # A deterministic salt from the row's own values, so a retried task
    # sends every row to the same bucket as before.
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    matchable = F.lit(True)
    for k in keys:
        matchable = matchable & F.col(k).isNotNull()
    buckets = F.when(matchable, F.coalesce(_BUCKETS, F.lit(1))).otherwise(F.lit(int(1 / (share or HOT_SHARE))))
    salted_left = left.join(hot_side, keys, "left").withColumn(_SALT, F.pmod(row_hash, buckets)).drop(_BUCKETS)
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce(_BUCKETS, F.lit(1)) - 1)
    salted_right = right.join(hot_side, keys, "left").withColumn(_SALT, F.explode(copies)).drop(_BUCKETS)
    return salted_left.join(salted_right, [*keys, _SALT], "left").drop(_SALT)
