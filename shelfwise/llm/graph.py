"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has long columns `a` and `b`, in any order and direction. Returns `node` and `component`
    for every node that has a link, apart from the components' smallest nodes themselves.

    Alternates two steps until the links stop changing: every node ties its larger neighbours to
    its smallest neighbour, then its smaller ones. The number of links never grows and the number
    of passes grows with the logarithm of the number of nodes. A node that many links meet in is
    reduced to its smallest neighbour before the shuffle, and Spark can split the join that follows.
    """
    current, state = _observed(_downward(links).distinct())
    while state["n"]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), narrow=True)
        larger = stored(_downward(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))), narrow=True)
        smallest = stored(larger.groupBy("a").agg(F.min("b").alias("b")), narrow=True)
        smaller = larger.join(smallest.withColumnRenamed("b", "m"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        before = state
        current, state = _observed(_downward(smaller.unionByName(smallest)).distinct())
        if before == state:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Links from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _observed(links: DataFrame) -> tuple[DataFrame, dict]:
    """The stored links with their number and a checksum, taken while they are written."""
    seen = Observation()
    kept = stored(links.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")), narrow=True)
    return kept, seen.get
