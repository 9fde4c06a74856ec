"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Vectors first get one more component that makes all of them equally long, so that the largest inner
product is also the smallest distance. Each tree splits them at medians along its own random
directions. A query walks all trees with one priority queue, always opening the nearest unopened cell
of any tree, until it has seen its share of leaves; all vectors in these leaves are then compared
exactly. Neighbouring leaves lie in one task, which passes on only the best of all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import sample, stored
from .vectors import matrix, usable


@dataclass(frozen=True)
class ForestSettings:
    """`sample_rows`: vectors that the splits are fitted on. `share`: leaves opened for each query, in leaves of one tree.

    Embeddings without much structure need a large share for a high recall. A task compares at most
    about `query_rows` queries with `chunk_rows` vectors from one of 2 ** `branch_levels` branches of a tree.
    """

    trees: int = 4
    leaf_rows: int = 1024
    sample_rows: int = 10_000
    share: float = 1.1
    branch_levels: int = 2
    chunk_rows: int = 32_768
    query_rows: int = 100_000
    seed: int = 3


@dataclass(frozen=True)
class Forest:
    """`directions[t]`: one direction for each level. `splits[t]`: thresholds of the nodes, level by level."""

    longest: float
    directions: np.ndarray
    splits: np.ndarray

    @property
    def levels(self) -> int:
        return self.directions.shape[1]

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.hstack([vectors, rest[:, None]])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        places = self.extended(vectors)
        out = np.zeros((len(vectors), len(self.directions)), dtype=np.int64)
        for tree, directions in enumerate(self.directions):
            node = np.zeros(len(vectors), dtype=np.int64)
            for direction in directions:
                node = 2 * node + 1 + (places @ direction > self.splits[tree, node])
            out[:, tree] = node - (2**self.levels - 1)
        return out

    def nearest_leaves(self, query: np.ndarray, count: int) -> list[tuple[int, int]]:
        """Trees and leaves in the order of their least possible distance from a query."""
        sides = self.directions @ np.append(query, 0.0)
        queue = [(0.0, tree, 0, 0) for tree in range(len(self.directions))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < count:
            far, tree, node, level = heapq.heappop(queue)
            if level == self.levels:
                found.append((tree, node - (2**self.levels - 1)))
                continue
            margin = sides[tree, level] - self.splits[tree, node]
            near = 2 * node + 1 + (margin > 0)
            heapq.heappush(queue, (far, tree, near, level + 1))
            heapq.heappush(queue, (far + margin**2, tree, 4 * node + 3 - near, level + 1))
        return found


def grow(sample: np.ndarray, longest: float, rows: int, settings: ForestSettings) -> Forest:
    """Fit the splits on a sample; leaves hold about `leaf_rows` of all rows, and 16 of the sample at least."""
    levels = max(0, min(int(np.ceil(np.log2(max(1, rows / settings.leaf_rows)))), int(np.log2(max(1, len(sample) / 16))), sample.shape[1]))
    rng = np.random.default_rng(settings.seed)
    size = sample.shape[1] + 1
    directions = np.stack([np.linalg.qr(rng.normal(size=(size, size)))[0][:levels] for _ in range(settings.trees)])
    forest = Forest(longest, directions, np.zeros((settings.trees, 2**levels)))
    places = forest.extended(sample)
    for tree in range(settings.trees):
        node = np.zeros(len(sample), dtype=np.int64)
        for direction in directions[tree]:
            along = places @ direction
            for each in np.unique(node):
                forest.splits[tree, each] = np.median(along[node == each])
            node = 2 * node + 1 + (along > forest.splits[tree, node])
    return forest


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", settings: ForestSettings | None = None) -> DataFrame:
    """The `count` vectors with the largest inner products found for each query, its own id apart.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the inner product in double precision;
    equal scores rank by the smaller id. Unusable vectors (see `usable`) take no part on either side.
    Rows that share an id count as one vector, the largest.
    """
    settings = settings or ForestSettings()
    one_each = lambda frame: stored(usable(frame, id_column, vector_column).groupBy("id").agg(F.max("vector").alias("vector")))
    rows = one_each(vectors)
    total, longest = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    if not total:
        return rows.selectExpr("id query_id", "1 rank", "id vec_id", "0D score")
    drawn = np.stack(sample(rows, settings.sample_rows)["vector"]).astype(np.float64)
    asked = one_each(queries).where(F.size("vector") == drawn.shape[1])
    forest = grow(drawn, float(np.sqrt(longest)), total, settings)
    visits = max(1, int(np.ceil(settings.share * 2**forest.levels)))
    below = max(0, forest.levels - settings.branch_levels)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column(1)))
            for tree in range(leaves.shape[1]):
                own = leaves[:, tree]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), tree), pa.int32()), pa.array(own >> below), pa.array(own), batch.column(0), batch.column(1)], ["tree", "branch", "leaf", "id", "vector"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                opened: dict[tuple[int, int, int], list[int]] = {}
                for row, query in enumerate(matrix(part.column(1))):
                    for tree, leaf in forest.nearest_leaves(query, visits):
                        opened.setdefault((row, tree, leaf >> below), []).append(leaf)
                row, tree, branch = np.array(list(opened), dtype=np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(branch), pa.array(list(opened.values()), pa.list_(pa.int64())), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))], ["tree", "branch", "leaves", "id", "vector"])

    members = stored(rows.mapInArrow(filed, "tree int, branch long, leaf long, id long, vector array<float>"))
    # Both sides of a branch are cut into parts that fit a task, and every part meets every other.
    chunks = stored(members.groupBy("tree", "branch").agg(F.ceil(F.count("*") / settings.chunk_rows).alias("chunks")), narrow=True)
    blocks = asked.count() // settings.query_rows + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    dealt = members.join(chunks, ["tree", "branch"]).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks")).withColumn("block", numbers(F.lit(blocks).cast("long"))).drop("chunks")
    routed = asked.mapInArrow(sent, "tree int, branch long, leaves array<long>, id long, vector array<float>").join(chunks, ["tree", "branch"])
    routed = routed.withColumn("chunk", numbers(F.col("chunks"))).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long"))).drop("chunks")

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _best(left, right, count)

    key = ["tree", "branch", "chunk", "block"]
    pairs = routed.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInPandas(best, "query_id long, vec_id long, score double")
    distinct = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return distinct.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _best(left: pd.DataFrame, right: pd.DataFrame, count: int, at_once: int = 512) -> pd.DataFrame:
    """The best of the vectors in `right` for each query in `left`, which visits the leaves it names.

    A query finds `count` vectors in every leaf, so only those of `at_once` queries are held before they are ranked.
    """
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64").astype({"score": "float64"})]
    if len(left) and len(right):
        own, asking = left["id"].to_numpy(), np.stack(left["vector"]).astype(np.float64)
        leaves = [(leaf, inside["id"].to_numpy(), np.stack(inside["vector"]).astype(np.float64)) for leaf, inside in right.sort_values("id").groupby("leaf")]
        for first in range(0, len(left), at_once):
            visits = left["leaves"].iloc[first : first + at_once]
            visitor, visited = np.repeat(np.arange(first, first + len(visits)), visits.str.len()), np.concatenate(list(visits))
            tops = []
            for leaf, ids, near in leaves:
                here = visitor[visited == leaf]
                tops += [_top(here[at : at + 256], own, asking, ids, near, count) for at in range(0, len(here), 256)]
            if tops:
                found.append(_ranked(pd.concat(tops)).groupby("query_id").head(count))
    return pd.concat(found)


def _top(rows: np.ndarray, own: np.ndarray, asking: np.ndarray, ids: np.ndarray, near: np.ndarray, count: int) -> pd.DataFrame:
    """The best of one leaf (`ids` ascending, `near`) for the queries in `rows`."""
    # Equal vectors must tie whatever the order of summation was.
    scores = np.where(own[rows, None] == ids, -np.inf, np.round(asking[rows] @ near.T, 12))
    top = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    query, place = np.repeat(rows, top.shape[1]), top.ravel()
    real = own[query] != ids[place]
    query, place = query[real], place[real]
    return pd.DataFrame({"query_id": own[query], "vec_id": ids[place], "score": np.einsum("ij,ij->i", asking[query], near[place])})


def _ranked(pairs: pd.DataFrame) -> pd.DataFrame:
    return pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
