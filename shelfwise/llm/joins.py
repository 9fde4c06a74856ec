"""Joining whole documents with a few keys, without shuffling the documents that cannot match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20


def marked(rows: DataFrame, few: DataFrame, rows_by: list[Column], few_by: list[Column]) -> DataFrame:
    """The rows with `_possible`, which is true for all that have a match among `few`, and for some others.

    The keys of `few` set bits in a filter of fixed size, which every task gets.
    """

    def place(by: list[Column]) -> tuple[Column, Column]:
        return F.shiftright(F.xxhash64(*by), 6).bitwiseAND(FILTER_WORDS - 1), F.xxhash64(*by).bitwiseAND(63).cast("int")

    own, bit = place(few_by)
    bits = few.select(own.alias("_place"), bit.alias("_bit")).groupBy("_place").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    own, bit = place(rows_by)
    found = rows.withColumns({"_own_place": own, "_own_bit": bit}).join(F.broadcast(bits), F.col("_own_place") == F.col("_place"), "left")
    return found.withColumn("_possible", F.coalesce(F.getbit("_bits", "_own_bit") == 1, F.lit(False))).drop("_place", "_bits", "_own_place", "_own_bit")


def join_few(rows: DataFrame, few: DataFrame, rows_by: list[Column], few_by: list[Column], how: str) -> DataFrame:
    """A `left`, `left_semi` or `left_anti` join with a stored table of few keys; NULL keys match each other."""
    both = marked(rows, few, rows_by, few_by)
    same = reduce(Column.__and__, (a.eqNullSafe(b) for a, b in zip(rows_by, few_by)))
    joined = both.where("_possible").join(few, same, how)
    if how != "left_semi":
        joined = joined.unionByName(both.where("not _possible"), allowMissingColumns=True)
    return joined.drop("_possible")
