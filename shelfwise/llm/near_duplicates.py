"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

Every text becomes a set of word shingles. Texts with equal sets collapse into one class at once.
MinHash samples of a class do two jobs: cut into bands, they put similar classes into common
buckets; folded into a parity bitmap (an odd sketch), they let Spark estimate the similarity of a
candidate pair from the number of differing bits. What passes is confirmed on the full sets.

Buckets are never expanded into all their pairs. Each is first compared with one of its members,
which joins nearly all of a group of copies into one component; only members that are still in
different components are then compared with each other, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from .graph import components
from .hashing import list_column, mix, shingle_sets
from .joins import join_few
from .storage import discard, stored


@dataclass(frozen=True)
class NearDuplicateSettings:
    """`percent`: least Jaccard similarity in percent; `words`: length of a shingle.

    With 28 bands of 4 samples, a pair at a similarity of 0.8 shares no bucket once in 2.5 million
    cases. The odd sketch has `bits` bits and drops candidates only when they are `deviations`
    standard deviations away from the wanted similarity.
    """

    words: int = 5
    percent: int = 80
    bands: int = 28
    rows: int = 4
    bits: int = 512
    deviations: float = 5.0
    block_shingles: int = 250_000
    seed: int = 1

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    @property
    def most_differing_bits(self) -> int:
        """Differing bits that a pair at the least similarity stays under, but for rare chance."""
        k, n, j = self.samples, self.bits, self.percent / 100
        differing = 2 * k * (1 - j) + self.deviations * 2 * np.sqrt(k * j * (1 - j))
        odd = n / 2 * (1 - np.exp(-2 * min(differing, 2 * k) / n))
        return int(np.ceil(odd + self.deviations / 2 * np.sqrt(n * (odd / n) * (1 - odd / n))))


SIGNED = "id long, n_shingles long, low long, high long, buckets array<long>, sketch array<long>"


def sign(sets: list[np.ndarray], settings: NearDuplicateSettings) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys and odd sketches of non-empty shingle sets, one row for each."""
    rng = np.random.default_rng(settings.seed)
    factors = rng.integers(0, 1 << 63, settings.samples, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, settings.samples, dtype=np.uint64)[:, None]
    lows = np.empty((len(sets), settings.samples), dtype=np.uint64)
    for i, own in enumerate(sets):
        parts = [(own[at : at + 4096] * factors + shifts).min(axis=1) for at in range(0, len(own), 4096)]
        lows[i] = parts[0] if len(parts) == 1 else np.min(parts, axis=0)
    numbered = mix(lows + np.arange(1, settings.samples + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    bands = numbered.reshape(len(sets), settings.bands, settings.rows)
    keys = np.zeros(bands.shape[:2], dtype=np.uint64)
    for k in range(settings.rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    places = (numbered % np.uint64(settings.bits)).astype(np.int64) + np.arange(len(sets))[:, None] * settings.bits
    parity = np.bincount(places.ravel(), minlength=len(sets) * settings.bits) & 1
    sketches = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(len(sets), settings.bits // 64)
    return keys.view(np.int64), sketches


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", settings: NearDuplicateSettings | None = None) -> DataFrame:
    """Group documents whose word shingle sets are similar, directly or through others.

    Returns `id`, `n_shingles`, `component_id` (the smallest id reachable over links, the row's own
    included) and `kept` (true for the row that has that id), one row for each input row.

    NULL texts and texts without words have no shingles and are linked with nothing. A row without
    id is kept, has no component and isn't compared. Rows that share an id count as one document.
    Other columns are ignored.
    """
    settings = settings or NearDuplicateSettings()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1), settings.words))
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, sketches = sign([sets[i] for i in full], settings)
                empty = np.zeros(0, dtype=np.int64)
                buckets, odd = [empty] * len(sets), [empty] * len(sets)
                for row, i in enumerate(full):
                    buckets[i], odd[i] = keys[row], sketches[row]
                digests = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()), list_column(buckets, pa.int64()), list_column(odd, pa.int64())],
                    ["id", "n_shingles", "low", "high", "buckets", "sketch"],
                )

    rows = stored(texts.mapInArrow(signed, SIGNED))
    copies = ["n_shingles", "low", "high"]
    compared = rows.where("id is not null and n_shingles > 0")
    classes = stored(compared.groupBy(*copies).agg(F.min("id").alias("id")))
    distinct = stored(compared.join(classes, [*copies, "id"], "left_semi"))
    links = _links_between(distinct, texts, settings)
    # Rows that share an id tie the classes of their texts together.
    same = compared.join(classes.withColumnRenamed("id", "first"), copies).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(same))
    component = F.coalesce("component", "id")
    return rows.join(found.withColumnRenamed("node", "id"), "id", "left").select("id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _links_between(distinct: DataFrame, texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Confirmed links that connect every component of the distinct sets."""
    members = distinct.select(F.explode("buckets").alias("bucket"), "id")
    centers = stored(members.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center <> last").drop("last"))
    shared = stored(members.join(centers, "bucket"))
    profiles = distinct.select("id", "n_shingles", "sketch")

    def sets_of(ids: DataFrame) -> DataFrame:
        """The full shingle sets of some documents; most texts are ruled out before and stay where they are."""
        wanted = stored(ids.select(F.col("id").alias("_id")).distinct(), narrow=True)
        chosen = join_few(texts, wanted, [F.col("id")], [F.col("_id")], "left_semi")
        return stored(chosen.mapInArrow(_set_rows(settings.words), "id long, shingles array<long>"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(_named(profiles, "a"), "a").join(_named(profiles, "b"), "b").where(_similar_sketches(settings))
        pairs = stored(pairs.select("a", "b"))
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        full = pairs.join(_named(sets, "b"), "b").join(_named(sets, "a"), "a")
        common = F.size(F.array_intersect("a_shingles", "b_shingles"))
        union = F.size("a_shingles") + F.size("b_shingles") - common
        links = stored(full.where(common * 100 >= union * settings.percent).select("a", "b"))
        discard(pairs, sets)
        return links

    links = confirmed(shared.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct())
    total, before = shared.count(), float("inf")
    for turn in count(1):
        found = components(links)
        links = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        mixed, work = _mixed_buckets(shared.drop("center"), found)
        if not work:
            return links
        if work <= 2 * total or work > before / 2:
            break
        before = work
        # Too many pairs remain: let another member of each bucket gather its copies first.
        chosen = mixed.groupBy("bucket").agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", "bucket", F.lit(turn))).alias("c"))
        fresh = mixed.join(stored(chosen, narrow=True), "bucket").where("component <> c.component").select(F.col("c.id").alias("a"), F.col("id").alias("b"))
        links = links.unionByName(confirmed(fresh.distinct()))
    families = components(shared.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")))
    return links.unionByName(_links_in_families(mixed, families, distinct, sets_of(mixed), settings))


def _links_in_families(mixed: DataFrame, families: DataFrame, distinct: DataFrame, sets: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links between the components that are left among members of mixed buckets.

    Members that buckets connect form a family. Those outside its largest component are compared with
    all of it, in blocks of a bounded number of shingles; only links leave a task, one for each member
    and component at most.
    """
    rows = mixed.select("id", "component").distinct().join(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "id", "left")
    rows = stored(rows.withColumn("family", F.coalesce("family", "id")).join(distinct.select("id", "n_shingles", "sketch"), "id").join(sets, "id"))
    parts = rows.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    whole = parts.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.ceil(F.sum("size") / settings.block_shingles).alias("blocks"))
    dealt = rows.join(stored(whole, narrow=True), "family").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    columns = ["family", "id", "component", "n_shingles", "sketch", "shingles"]
    few = dealt.where("component <> largest").select(F.col("own").alias("left"), F.col("other").alias("right"), *columns)
    every = stored(dealt.select(F.col("other").alias("left"), F.col("own").alias("right"), *columns))

    def compare(few: pd.DataFrame, every: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(few) and len(every):
            ids, components_, sizes = (every[c].to_numpy() for c in ("id", "component", "n_shingles"))
            sketches = np.stack(every["sketch"])
            for row in few.itertuples():
                close = np.bitwise_count(sketches ^ row.sketch).sum(axis=1) <= settings.most_differing_bits
                fits = np.minimum(sizes, row.n_shingles) * 100 >= np.maximum(sizes, row.n_shingles) * settings.percent
                near = np.flatnonzero(close & fits & (components_ != row.component))
                if not len(near):
                    continue
                shared = np.isin(np.concatenate([every["shingles"].iloc[i] for i in near]), row.shingles)
                common = np.add.reduceat(shared, np.concatenate([[0], np.cumsum(sizes[near])[:-1]]), dtype=np.int64)
                linked = near[common * 100 >= (sizes[near] + row.n_shingles - common) * settings.percent]
                found += [(row.id, ids[i]) for i in linked[np.unique(components_[linked], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    keys = ["family", "left", "right"]
    return stored(few.groupBy(*keys).cogroup(every.groupBy(*keys)).applyInPandas(compare, "a long, b long"))


def _mixed_buckets(shared: DataFrame, found: DataFrame) -> tuple[DataFrame, int]:
    """Members of buckets that still hold several components, and the pairs to look at among them.

    `major` marks members of the bucket's largest component. Each of the others would have to be
    compared with the whole bucket.
    """
    labelled = stored(shared.join(found.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component")))
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("largest")).where("parts > 1")
    joined = labelled.join(stored(buckets, narrow=True), "bucket").withColumn("major", F.col("component") == F.col("largest.component"))
    seen = Observation()
    joined = joined.observe(seen, F.sum(F.when(~F.col("major"), F.col("size")).otherwise(0)).alias("work"))
    mixed = stored(joined.select("bucket", "id", "component", "major"), narrow=True)
    return mixed, seen.get["work"] or 0


def _named(frame: DataFrame, side: str) -> DataFrame:
    return frame.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in frame.columns if c != "id"])


def _similar_sketches(settings: NearDuplicateSettings) -> Column:
    """Whether set sizes allow the similarity and few enough parity bits differ."""
    differing = sum((F.bit_count(F.col("a_sketch")[k].bitwiseXOR(F.col("b_sketch")[k])) for k in range(settings.bits // 64)), F.lit(0))
    smaller, larger = F.least("a_n_shingles", "b_n_shingles"), F.greatest("a_n_shingles", "b_n_shingles")
    return (smaller * 100 >= larger * settings.percent) & (differing <= settings.most_differing_bits)


def _set_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), list_column(sets, pa.int64())], ["id", "shingles"])

    return rows
