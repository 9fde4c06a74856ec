"""Near-duplicate embeddings by NN-descent over groups of very close vectors.

Two vectors are linked if the angle between them is at most a limit. Vectors within half that angle of
a common centre are all linked with each other, so they are gathered into a ball first and never
compared in pairs. Neighbour lists of the balls' centres start from shared hash buckets and are
refined by looking at neighbours of neighbours; lists that are full of close neighbours grow. A
sample is compared with everything to audit the recall. The angle between two centres and the size of
their balls mostly decide whether all of their members are linked or none; only members of other
pairs of balls are compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import components
from .storage import sample, stored
from .vectors import matrix, usable


@dataclass(frozen=True)
class VectorDuplicateSettings:
    """`least`: cosine of a link. `list_size`: neighbours that a list starts with.

    `audit_rows` centres are compared with all others; below `least_recall`, more hash tables follow.
    """

    least: float = 0.95
    tables: int = 24
    bucket_rows: int = 64
    ball_bits: int = 14
    ball_passes: int = 4
    list_size: int = 8
    audit_rows: int = 200
    least_recall: float = 0.99
    chunk_rows: int = 2048
    seed: int = 5

    @property
    def angle(self) -> float:
        return float(np.arccos(self.least))


SLACK = 1e-7


def vector_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", settings: VectorDuplicateSettings | None = None) -> DataFrame:
    """Groups of vectors that are linked by cosine, directly or through others.

    Returns `vec_id`, `n_links` (other vectors linked directly), `component_id` (the smallest id
    reachable) and `kept` (true for the row with that id), one row for each input row. Unusable
    vectors (see `usable`) are linked with nothing. Rows that share an id count as one vector.
    """
    settings = settings or VectorDuplicateSettings()
    rows = usable(vectors, id_column, vector_column).groupBy("id").agg(F.max("vector").alias("vector"))
    units = stored(rows.mapInArrow(_units, "id long, unit array<double>"))
    balls = _balls(units, settings)
    centers = stored(balls.groupBy("ball").agg(F.count("*").alias("size"), F.max("angle").alias("radius")).join(units.select(F.col("id").alias("ball"), "unit"), "ball"))
    pairs = _close_centers(centers, settings)
    side = lambda s: centers.select(F.col("ball").alias(s), F.col("size").alias(f"{s}_size"), F.col("radius").alias(f"{s}_radius"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("between", F.acos(F.least("cosine", F.lit(1.0)))).withColumn("reach", F.col("a_radius") + F.col("b_radius"))
    near = stored(near.where(F.col("between") - F.col("reach") <= settings.angle + SLACK).withColumn("all", F.col("between") + F.col("reach") <= settings.angle - SLACK))
    sure = near.where("all")
    whole = sure.select(F.col("a").alias("ball"), F.col("b_size").alias("n")).unionByName(sure.select(F.col("b").alias("ball"), F.col("a_size").alias("n"))).groupBy("ball").agg(F.sum("n").alias("whole"))
    single = stored(_member_links(near.where("not all").select("a", "b"), balls, centers, units, settings))
    found = components(sure.select("a", "b").unionByName(single.select("a", "b")))
    counts = single.groupBy("id").agg(F.sum("n").alias("single"))
    ball = balls.join(centers.select("ball", "size"), "ball").join(whole, "ball", "left").join(found.withColumnRenamed("node", "ball"), "ball", "left").join(counts, "id", "left")
    linked = stored(ball.select("id", (F.col("size") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("single", F.lit(0))).alias("n"), F.coalesce("component", "ball").alias("component_id")))
    every = vectors.select(F.col(id_column).cast("long").alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return every.join(linked, F.col("vec_id") == F.col("id"), "left").select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = matrix(batch.column(1))
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(rows / np.linalg.norm(rows, axis=1, keepdims=True))], ["id", "unit"])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _hashed(tables: int, bits: int, seed: int):
    """A row for each vector and table, with the side of `bits` random planes that it lies on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = matrix(batch.column(1))
            for table in range(tables):
                planes = np.random.default_rng([seed, table]).normal(size=(units.shape[1], bits))
                code = (units @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(code * tables + table), batch.column(0), batch.column(1)], ["code", "id", "unit"])

    return rows


def _cosine(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _balls(units: DataFrame, settings: VectorDuplicateSettings) -> DataFrame:
    """`ball` (the id of the centre, the smallest in the ball), `id` and `angle` from the centre."""
    left, parts = units, []
    for turn in range(settings.ball_passes):
        coded = stored(left.mapInArrow(_hashed(1, settings.ball_bits, settings.seed + 1000 + turn), "code long, id long, unit array<double>"))
        centers = stored(coded.groupBy("code").agg(F.min_by(F.struct("id", "unit"), "id").alias("center"), F.count("*").alias("n")).where("n > 1"))
        angle = F.acos(F.least(_cosine("unit", "center.unit"), F.lit(1.0)))
        near = coded.join(centers, "code").where("id <> center.id").select(F.col("center.id").alias("ball"), "id", angle.alias("angle")).where(F.col("angle") <= settings.angle / 2 - SLACK)
        near = stored(near)
        taken = near.unionByName(near.select("ball", F.col("ball").alias("id"), F.lit(0.0).alias("angle")).distinct())
        parts.append(taken)
        left = stored(left.join(taken.select("id"), "id", "left_anti"))
    out = left.select(F.col("id").alias("ball"), "id", F.lit(0.0).alias("angle"))
    for part in parts:
        out = out.unionByName(part)
    return stored(out)


def _close_centers(centers: DataFrame, settings: VectorDuplicateSettings) -> DataFrame:
    """Pairs of centres (`a` < `b`, `cosine`) that are so close that their members may be linked."""
    rows = centers.select(F.col("ball").alias("id"), "unit")
    total = rows.count()
    bits = max(1, int(np.ceil(np.log2(max(2, total / settings.bucket_rows)))))
    # No two balls farther apart than twice the angle can hold linked members.
    floor = float(np.cos(min(np.pi, 2 * settings.angle))) - SLACK
    truth = stored(_audit(rows, floor, settings))
    known, size = None, settings.list_size
    for turn in range(3):
        buckets = rows.mapInArrow(_hashed(settings.tables, bits, settings.seed + turn), "code long, id long, unit array<double>")
        start = buckets.groupBy("code").applyInPandas(_nearest(size, floor, settings.chunk_rows), "a long, b long, cosine double")
        known = stored((start if known is None else known.unionByName(start)).groupBy("a", "b").agg(F.max("cosine").alias("cosine")))
        known = _descend(known, rows, floor, size)
        missed = truth.join(known, ["a", "b"], "left_anti").count()
        if missed <= (1 - settings.least_recall) * truth.count():
            break
    return known.unionByName(truth).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def _descend(known: DataFrame, rows: DataFrame, floor: float, size: int) -> DataFrame:
    """Compare neighbours of neighbours until no new close pairs turn up."""
    count = known.count()
    while count:
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
        place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
        ranked = stored(both.withColumn("place", place).where(F.col("place") <= size + 1))
        lists = ranked.where(F.col("place") <= size)
        through = lists.select(F.col("b").alias("via"), "a").join(lists.select(F.col("a").alias("via"), "b"), "via").where("a < b").select("a", "b").distinct()
        fresh = through.join(known, ["a", "b"], "left_anti")
        measured = fresh.join(rows.select(F.col("id").alias("a"), F.col("unit").alias("a_unit")), "a").join(rows.select(F.col("id").alias("b"), F.col("unit").alias("b_unit")), "b")
        found = stored(measured.select("a", "b", _cosine("a_unit", "b_unit").alias("cosine")).where(F.col("cosine") >= floor))
        saturated = not ranked.where(F.col("place") > size).isEmpty()
        added = found.count()
        if not added and not saturated:
            break
        if added:
            known = stored(known.unionByName(found))
        if saturated:
            size *= 2
    return known


def _nearest(size: int, floor: float, block: int):
    def pairs(bucket: pd.DataFrame) -> pd.DataFrame:
        ids, units = bucket["id"].to_numpy(), np.stack(bucket["unit"])
        found = []
        for at in range(0, len(ids), block):
            scores = units[at : at + block] @ units.T
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -2
            if scores.shape[1] > size:
                scores[scores < np.partition(scores, -size, axis=1)[:, -size, None]] = -2
            i, j = np.nonzero(scores >= floor)
            found.append((ids[i + at], ids[j], scores[i, j]))
        a, b, cosine = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "cosine": cosine})

    return pairs


def _audit(rows: DataFrame, floor: float, settings: VectorDuplicateSettings) -> DataFrame:
    """All close pairs of a bounded sample of centres, from a comparison with every other centre."""
    drawn = sample(rows, settings.audit_rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, units = drawn["id"].to_numpy(), np.stack(drawn["unit"])
        for batch in batches:
            ids, scores = batch.column(0).to_numpy(), matrix(batch.column(1)) @ units.T
            i, j = np.nonzero((scores >= floor) & (ids[:, None] != own))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], own[j])), pa.array(np.maximum(ids[i], own[j])), pa.array(scores[i, j])], ["a", "b", "cosine"])

    if drawn.empty:
        return rows.selectExpr("id a", "id b", "0D cosine")
    return rows.mapInArrow(scan, "a long, b long, cosine double").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))


def _member_links(pairs: DataFrame, balls: DataFrame, centers: DataFrame, units: DataFrame, settings: VectorDuplicateSettings) -> DataFrame:
    """Links between members of pairs of balls: `id`, `n` linked members on the other side, `a`, `b`."""
    involved = pairs.select(F.col("a").alias("ball")).unionByName(pairs.select(F.col("b").alias("ball"))).distinct()
    members = stored(balls.select("ball", "id").join(involved, "ball").join(units, "id"))
    chunks = centers.select("ball", F.ceil(F.col("size") / settings.chunk_rows).alias("chunks"))
    held = stored(members.join(chunks, "ball").select(F.col("ball").alias("b"), F.pmod(F.xxhash64("id"), "chunks").alias("chunk"), "id", "unit"))
    asking = pairs.join(members.withColumnRenamed("ball", "a"), "a").join(chunks.withColumnRenamed("ball", "b"), "b")
    asking = asking.select("a", "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), "id", "unit")

    def links(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "n": [], "a": [], "b": []})]
        if len(left) and len(right):
            ids, units = right["id"].to_numpy(), np.stack(right["unit"])
            for at in range(0, len(left), settings.chunk_rows):
                part = left.iloc[at : at + settings.chunk_rows]
                linked = np.stack(part["unit"]) @ units.T >= settings.least
                found.append(pd.DataFrame({"id": part["id"], "n": linked.sum(axis=1), "a": part["a"], "b": part["b"]}))
                for ball in part["a"].unique():
                    found.append(pd.DataFrame({"id": ids, "n": linked[(part["a"] == ball).to_numpy()].sum(axis=0), "a": ball, "b": part["b"].iloc[0]}))
        out = pd.concat(found)
        return out[out["n"] > 0]

    return asking.groupBy("b", "chunk").cogroup(held.groupBy("b", "chunk")).applyInPandas(links, "id long, n long, a long, b long")
