"""Packing documents into padded batches with optimal length buckets.

Documents of one batch are padded to a common length. One aggregation counts the documents of each
length; dynamic programming over that histogram then finds the bucket boundaries with the least
padding in all. Inside each bucket, batches hold as many documents as the token budget allows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

TOKEN = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class PackSettings:
    """`budget`: padded tokens of a batch. `slice_rows`: about how many rows are numbered by one task."""

    buckets: int = 32
    budget: int = 65536
    slice_rows: int = 50_000


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most `buckets` buckets of lengths with the least padding in all.

    `lengths` are distinct and ascending. With prefix counts C, padding up to length i with the
    last bucket starting after j is a constant of i plus best(j) - C(j) * length(i), a line for
    each j. Slopes fall and lengths rise, so each pass walks once along the lines' lower hull.
    """
    n = len(lengths)
    if n == 0:
        return []
    upto = [0, *np.cumsum(counts.astype(object))]
    sizes = [int(x) for x in lengths]
    best: list[float | int] = [0] + [float("inf")] * n  # padded tokens of the first i lengths
    cuts: list[list[int]] = []
    for _ in range(min(buckets, n)):
        hull: list[int] = []
        at, fresh, cut = 0, [float("inf")] * (n + 1), [0] * (n + 1)
        for i in range(1, n + 1):
            j = i - 1
            if best[j] != float("inf"):
                while len(hull) - at >= 2:
                    a, b = hull[-2], hull[-1]
                    # The middle line is nowhere lowest if the outer two meet before it takes over.
                    if (best[j] - best[a]) * (upto[b] - upto[a]) <= (best[b] - best[a]) * (upto[j] - upto[a]):
                        hull.pop()
                    else:
                        break
                hull.append(j)
            size = sizes[i - 1]
            while len(hull) - at >= 2 and best[hull[at + 1]] - upto[hull[at + 1]] * size <= best[hull[at]] - upto[hull[at]] * size:
                at += 1
            if len(hull) > at:
                fresh[i] = best[hull[at]] + (upto[i] - upto[hull[at]]) * size
                cut[i] = hull[at]
        best = fresh
        cuts.append(cut)
    bounds, i = [], n
    for cut in reversed(cuts):
        bounds.append(sizes[i - 1])
        i = cut[i]
    return bounds[::-1]


def pack(docs: DataFrame, length: Column | None = None, settings: PackSettings | None = None) -> DataFrame:
    """Give every document a batch.

    Returns `doc_id`, `length` (tokens), `bucket`, `padded_length`, `batch` (numbered from 0 in each
    bucket) and `place` in the batch, one row for each input row. By default a token is a run of
    letters, a run of digits or a single other character; pass `length` to use a tokenizer's count.

    NULL and empty texts have length 0 and share batches of padded length 0 with up to `budget`
    rows. A document longer than the budget gets a batch of its own and stays whole.
    """
    settings = settings or PackSettings()
    if length is None:
        length = F.regexp_count(F.col("text").cast("string"), F.lit(TOKEN))
    rows = stored(docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("length")))
    # One row for each distinct length reaches the driver: bounded by the longest text.
    histogram = rows.groupBy("length").count().orderBy("length").toPandas()
    bounds = bucket_boundaries(histogram["length"].to_numpy(), histogram["count"].to_numpy(), settings.buckets)
    if not bounds:
        return rows.selectExpr("doc_id", "length", "0 as bucket", "0L as padded_length", "0L as batch", "0L as place")
    limits = F.array(*[F.lit(b) for b in bounds])
    bucket = F.size(F.filter(limits, lambda b: b < F.col("length")))
    slices = max(1, int(histogram["count"].sum()) // settings.slice_rows)
    dealt = rows.withColumn("bucket", bucket).withColumn("slice", F.pmod(F.xxhash64("doc_id", "length"), F.lit(slices)))
    counts = dealt.groupBy("bucket", "slice").agg(F.count("*").alias("n"))
    before = stored(counts.select("bucket", "slice", (F.sum("n").over(Window.partitionBy("bucket").orderBy("slice")) - F.col("n")).alias("before")))
    number = F.row_number().over(Window.partitionBy("bucket", "slice").orderBy(F.xxhash64("doc_id"), "doc_id", "length")) - 1
    placed = dealt.withColumn("number", number).join(before, ["bucket", "slice"]).withColumn("padded_length", F.element_at(limits, F.col("bucket") + 1))
    rank = F.col("before") + F.col("number")
    room = F.greatest(F.lit(1), F.floor(F.lit(settings.budget) / F.greatest("padded_length", F.lit(1)))).cast("long")
    return placed.select("doc_id", "length", "bucket", "padded_length", F.floor(rank / room).alias("batch"), (rank % room).alias("place"))
