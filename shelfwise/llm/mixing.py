"""Mixing sources to target weights.

1. *Targets.* All words are shared among the sources by weight. A source gives at most `most_passes`
   times its own words; what exceeds that is shared again among the others.
2. *Blocks.* Each source is dealt into at most `blocks` blocks by a hash, in a random order. A
   target is met by whole passes over the source, then by whole blocks, then by single documents
   of one block, so that the words taken come near the target.
3. *Shards.* The numbers of blocks that each source gives are split between two halves of the
   output shards as a random permutation of all blocks would fall (a multivariate hypergeometric
   draw), and each half is split again, down to single shards. Every shard then holds nearly the
   same mix, without one global shuffle of the documents.
4. Each shard takes the next blocks of every source in their random order, and its rows are put
   into random order within the shard.

Everything is a Spark SQL expression; the same input and seed give the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """`weights` go round the sources in the order of their names. `levels`: 2 ** levels shards."""

    weights: tuple[float, ...] = (5, 2, 1)
    most_passes: int = 3
    blocks: int = 1024
    block_rows: int = 64
    levels: int = 4
    seed: int = 7


def mix_plan(docs: DataFrame, settings: MixSettings | None = None) -> DataFrame:
    """What a mix takes from each document of columns `doc_id`, `source` and `text`.

    Returns `doc_id`, `size` (words in the text, 0 for NULL), `source_size`, `target` (of the
    source), `taken` (words taken, repeats counted) and `shards` (the shard of each copy), one row
    for each input row. Rows with a NULL source form a source of their own, last in order. Equal
    rows are taken alike.
    """
    settings = settings or MixSettings()
    return _planned(docs, settings).select("doc_id", F.col("_size").alias("size"), F.col("_p.source_size").alias("source_size"), F.col("_p.target").alias("target"), (F.size("_shards") * F.col("_size")).alias("taken"), F.col("_shards").alias("shards"))


def mix(docs: DataFrame, settings: MixSettings | None = None) -> DataFrame:
    """The mixed documents: each input row as often as the plan takes it, with all its columns.

    Rows of a shard lie together, in random order.
    """
    settings = settings or MixSettings()
    copies = _planned(docs, settings).select(*[F.col(f"`{c}`") for c in docs.columns], "_hash", F.posexplode("_shards").alias("_copy", "_shard"))
    shards = copies.repartitionByRange("_shard", "_hash").sortWithinPartitions("_shard", F.xxhash64("_hash", "_copy"))
    return shards.drop("_hash", "_copy", "_shard")


def _planned(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    marked = docs.withColumn("_size", size).withColumn("_hash", F.xxhash64(F.lit(settings.seed), "doc_id", "_size"))
    rows = stored(marked.select("source", "_size", "_hash"))
    sources = stored(_targets(rows, settings))
    blocks = _blocks(rows, sources, settings)
    partial = _cuts(rows, sources, blocks, settings)
    plan = stored(blocks.join(_shard_starts(blocks, settings), blocks["key"] == F.col("owner")).join(partial, ["key", "block"], "left").select(
        "source", "block", "source_size", "target", "n_blocks", _shards_of("copies").alias("shards"),
        F.when(F.col("partial"), _shard_at(F.col("place") + F.col("copies") * F.col("n_blocks"))).alias("extra_shard"), "first_cut", "second_cut",
    ))
    plan = plan.select(F.struct("*").alias("_p"))
    # The number of blocks of a source follows from its rows, so documents find their block by hash.
    counted = marked.join(sources.select(F.col("source").alias("_source"), "n_blocks"), F.col("source").eqNullSafe(F.col("_source")))
    joined = counted.withColumn("_block", _block(F.col("n_blocks"))).join(plan, F.col("source").eqNullSafe(F.col("_p.source")) & (F.col("_block") == F.col("_p.block")))
    early = F.coalesce(F.col("_hash") <= F.col("_p.first_cut"), F.lit(False))
    short = F.coalesce(F.struct("_size", "_hash") <= F.col("_p.second_cut"), F.lit(False))
    extra = F.when((early | short) & F.col("_p.extra_shard").isNotNull(), F.array("_p.extra_shard")).otherwise(F.array().cast("array<int>"))
    return joined.withColumn("_shards", F.concat("_p.shards", extra))


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("_hash"), n_blocks)


def _targets(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """One row for each source: its size, target and number of blocks.

    In the order of how soon they reach their limit, a source is full if the share that it would
    get, were it the first that isn't, exceeds the limit. The windows run over sources, not rows.
    """
    sizes = rows.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("n_rows"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    limit = (F.col("source_size") * settings.most_passes).cast("double")
    weighed = sizes.withColumn("key", order).withColumn("weight", F.element_at(weights, (F.col("key") - 1) % len(settings.weights) + 1)).withColumn("limit", limit)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - (F.sum("limit").over(by_limit) - F.col("limit"))) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    full = weighed.withColumn("full", share * F.col("weight") >= F.col("limit"))
    left = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / F.when(open_weight > 0, open_weight))
    n_blocks = F.least(F.lit(settings.blocks), F.ceil(F.col("n_rows") / settings.block_rows)).cast("long")
    return full.select("key", "source", "source_size", target.alias("target"), n_blocks.alias("n_blocks"))


def _blocks(rows: DataFrame, sources: DataFrame, settings: MixSettings) -> DataFrame:
    """The blocks of each source in random order, with the number of passes that take them whole.

    `wanted` is what the one partly taken block still has to give.
    """
    named = sources.withColumnRenamed("source", "_source")
    words = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("block", _block(F.col("n_blocks"))).groupBy("key", "block").agg(F.sum("_size").alias("words"))
    turn = Window.partitionBy("key").orderBy(F.xxhash64(F.lit(settings.seed), "key", "block"), "block")
    placed = words.join(sources, "key").withColumn("place", F.row_number().over(turn) - 1).withColumn("before", F.sum("words").over(turn) - F.col("words"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = placed.withColumn("passes", passes).withColumn("wanted", F.col("target") - F.col("passes") * F.col("source_size") - F.col("before"))
    whole = (F.col("words") > 0) & (F.col("wanted") >= F.col("words"))
    copies = F.col("passes") + whole.cast("int")
    return stored(rest.withColumn("copies", copies.cast("int")).withColumn("partial", ~whole & (F.col("wanted") > 0) & (F.col("words") > 0)))


def _cuts(rows: DataFrame, sources: DataFrame, blocks: DataFrame, settings: MixSettings) -> DataFrame:
    """Which documents of the partly taken blocks are taken: up to a hash, then the shortest others."""
    named = sources.select("key", F.col("source").alias("_source"), "n_blocks")
    keyed = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("block", _block(F.col("n_blocks")))
    inside = keyed.join(blocks.where("partial").select("key", "block", "wanted"), ["key", "block"])
    first = inside.withColumn("upto", F.sum("_size").over(Window.partitionBy("key").orderBy("_hash")))
    fits = F.col("upto") <= F.col("wanted")
    whole = Window.partitionBy("key")
    first = first.withColumn("first_cut", F.max(F.when(fits, F.col("_hash"))).over(whole)).withColumn("missing", F.col("wanted") - F.coalesce(F.max(F.when(fits, F.col("upto"))).over(whole), F.lit(0)))
    other = ~F.coalesce(F.col("_hash") <= F.col("first_cut"), F.lit(False))
    upto = F.sum(F.when(other, F.col("_size")).otherwise(0)).over(Window.partitionBy("key").orderBy("_size", "_hash"))
    second = first.withColumn("near", other & (upto - F.col("_size") / 2 <= F.col("missing")))
    return second.groupBy("key", "block").agg(F.max("first_cut").alias("first_cut"), F.max(F.when(F.col("near"), F.struct("_size", "_hash"))).alias("second_cut"))


def _shards_of(copies: str) -> Column:
    turns = F.when(F.col(copies) > 0, F.sequence(F.lit(0), F.col(copies) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(turns, lambda turn: _shard_at(F.col("place") + turn * F.col("n_blocks")))


def _shard_at(place: Column) -> Column:
    """The shard whose range of the source's block order holds a place."""
    return F.size(F.filter("starts", lambda start: start <= place)) - 1


def _shard_starts(blocks: DataFrame, settings: MixSettings) -> DataFrame:
    """Where each shard's range begins in the block order of each source (`owner`)."""
    given = blocks.groupBy("key").agg(F.sum(F.col("copies") + F.col("partial").cast("int")).cast("long").alias("n"))
    node = given.agg(F.sort_array(F.collect_list(F.struct("key", "n"))).alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    for level in range(settings.levels):
        halves = node.select("shard", "quotas", F.explode(F.array(_left_half(level, settings))).alias("left"))
        left = F.zip_with("quotas", "left", lambda q, x: F.struct(q["key"].alias("key"), x.alias("n")))
        right = F.zip_with("quotas", "left", lambda q, x: F.struct(q["key"].alias("key"), (q["n"] - x).alias("n")))
        node = halves.select(F.col("shard").alias("parent"), F.posexplode(F.array(left, right)).alias("side", "quotas")).select((F.col("parent") * 2 + F.col("side")).alias("shard"), "quotas")
    each = node.select("shard", F.inline("quotas"))
    start = F.sum("n").over(Window.partitionBy("key").orderBy("shard")) - F.col("n")
    ordered = each.withColumn("start", start).groupBy("key").agg(F.sort_array(F.collect_list("start")).alias("starts"))
    return stored(ordered.withColumnRenamed("key", "owner"), narrow=True)


def _left_half(level: int, settings: MixSettings) -> Column:
    """How many blocks of each source fall into the left half of a node's shards.

    Half of all blocks go left. Source by source, the number is drawn from the hypergeometric
    distribution that the sources before it leave.
    """
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q["n"])
    start = F.struct(total.alias("blocks"), F.floor(total / 2).alias("seats"), F.array().cast("array<bigint>").alias("left"))

    def take(state: Column, quota: Column) -> Column:
        chance = (F.xxhash64(F.lit(settings.seed + level), F.col("shard"), quota["key"]).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
        drawn = hypergeometric(state["blocks"], quota["n"], state["seats"], chance)
        after = F.transform(F.array(drawn), lambda x: F.struct((state["blocks"] - quota["n"]).alias("blocks"), (state["seats"] - x).alias("seats"), F.concat(state["left"], F.array(x)).alias("left")))
        return after[0]

    return F.aggregate("quotas", start, take, lambda state: state["left"])


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of `marked` items are among `drawn` out of `total`, for a uniform `chance` in (0, 1).

    Probabilities are taken relative to the likeliest number and followed outwards for twelve
    standard deviations, so the work grows with the square root of the counts.
    """
    n, k, m = total.cast("double"), marked.cast("double"), drawn.cast("double")
    middle = F.floor((m + 1) * (k + 1) / (n + 2)).cast("long")
    spread = F.ceil(F.sqrt(m * k / F.greatest(n, F.lit(1.0)) * (1 - m / F.greatest(n, F.lit(1.0)))) * 12).cast("long") + 12
    lowest = F.greatest(F.lit(0).cast("long"), (m + k - n).cast("long"), middle - spread)
    highest = F.least(marked, drawn, middle + spread)
    none = F.array().cast("array<bigint>")
    above = F.when(highest > middle, F.sequence(middle + 1, highest)).otherwise(none)
    below = F.when(lowest < middle, F.sequence(middle - 1, lowest, F.lit(-1).cast("long"))).otherwise(none)

    def up(x: Column) -> Column:
        return (k - x + 1) * (m - x + 1) / (x * (n - k - m + x))

    def down(x: Column) -> Column:
        return (x + 1) * (n - k - m + x + 1) / ((k - x) * (m - x))

    def weight(side: Column, ratio) -> Column:
        zero = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"))
        return F.aggregate(side, zero, lambda s, x: F.struct((s["w"] * ratio(x)).alias("w"), (s["sum"] + s["w"] * ratio(x)).alias("sum")), lambda s: s["sum"])

    def pick(side: Column, ratio, rest: Column) -> Column:
        """The first number whose cumulated weight reaches `rest`."""
        zero = F.struct(F.lit(1.0).alias("w"), rest.alias("rest"), F.lit(None).cast("long").alias("found"))
        step = lambda s, x: F.struct((s["w"] * ratio(x)).alias("w"), (s["rest"] - s["w"] * ratio(x)).alias("rest"), F.coalesce(s["found"], F.when(s["rest"] - s["w"] * ratio(x) <= 0, x)).alias("found"))
        return F.aggregate(side, zero, step, lambda s: s["found"])

    over, under = weight(above, up), weight(below, down)
    rest = chance * (1 + over + under) - 1
    return F.when(rest <= 0, middle).otherwise(F.coalesce(pick(above, up, rest), pick(below, down, rest - over), middle))
