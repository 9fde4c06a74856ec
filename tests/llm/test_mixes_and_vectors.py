"""Mixing, packing and vector operators against plain versions, on small made-up tables."""

import tracemalloc
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.mixing import hypergeometric, mix, mix_plan
from shelfwise.llm.neighbors import ForestSettings, _best, nearest_neighbors
from shelfwise.llm.packing import PackSettings, bucket_boundaries, pack
from shelfwise.llm.vector_duplicates import vector_duplicates
from tests.llm.test_texts import ODD, table


def test_draws_follow_the_hypergeometric_distribution(spark):
    rows = spark.range(4000).select(((F.col("id") + 0.5) / 4000).alias("u"))
    for total, marked, drawn in ((20, 7, 10), (9, 9, 4), (50, 1, 25), (6, 0, 3)):
        found = Counter(r[0] for r in rows.select(hypergeometric(*[F.lit(x).cast("long") for x in (total, marked, drawn)], F.col("u"))).collect())
        for x in range(drawn + 1):
            chance = comb(marked, x) * comb(total - marked, drawn - x) / comb(total, drawn)
            assert found[x] / 4000 == pytest.approx(chance, abs=0.001)


def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 900, "c": 300, None: 500}
    rows = [(i * 10 + k, "w " * (1 + (i * 7) % 23), s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("kept"))
    plan = mix_plan(docs).toPandas()
    assert len(plan) == len(rows) and (plan["taken"] <= 3 * plan["size"]).all()
    by_source = plan.groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert by_source["target"].sum() == pytest.approx(plan["size"].sum())
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 2
    assert by_source["target"].iloc[0] == 3 * by_source.index[0]  # the smallest source is used up
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan["shards"].map(len).sum()


def test_boundaries_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = np.sort(rng.choice(60, rng.integers(1, 9), replace=False))
        counts = rng.integers(1, 20, len(lengths))
        padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
        for buckets in (1, 2, 3, 20):
            best = min(padded([*x, lengths[-1]]) for k in range(min(buckets, len(lengths))) for x in combinations(lengths[:-1], k))
            found = bucket_boundaries(lengths, counts, buckets)
            assert padded(found) == best and len(found) <= buckets


def test_batches_stay_within_the_budget(spark):
    docs = table(spark, ["w " * (i % 90) for i in range(2000)] + ODD)
    rows = pack(docs, settings=PackSettings(buckets=5, budget=500, slice_rows=100)).toPandas()
    assert len(rows) == docs.count() and (rows["length"] <= rows["padded_length"]).all()
    batches = rows.groupby(["bucket", "batch"]).agg(n=("place", "size"), places=("place", "nunique"), padded=("padded_length", "first"))
    assert (batches["n"] == batches["places"]).all()
    assert ((batches["n"] * batches["padded"] <= 500) | (batches["n"] == 1)).all()
    room = (500 // batches["padded"].clip(lower=1)).clip(lower=1)
    assert ((batches["n"] < room).groupby("bucket").sum() <= 1).all()


def vectors(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(900, 16))
    rows[300:500] = rows[7] + rng.normal(size=(200, 16)) * 0.12
    rows[500:520] = rows[8]
    rows[520] = 0
    table_ = [(i, [float(x) for x in np.float32(r)], "extra") for i, r in enumerate(rows)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None] * 8, ""), (903, [float("nan")] * 16, ""), (904, [1.0], "")]
    return np.delete(np.float32(rows).astype(float), 520, axis=0), np.delete(np.arange(900), 520), spark.createDataFrame(table_ + odd, "vec_id long, embedding array<float>, id string")


def test_nearest_neighbors_find_most_of_the_true_ones(spark):
    rows, ids, frame = vectors(spark)
    found = nearest_neighbors(frame, frame.where("vec_id % 20 = 0"), count=5, settings=ForestSettings(leaf_rows=100, chunk_rows=64)).toPandas()
    asked = [i for i in ids if i % 20 == 0]
    hits = 0
    for i in asked:
        scores = np.where(ids == i, -np.inf, np.round(rows @ rows[ids == i][0], 12))
        own = found[found["query_id"] == i].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5] and i not in set(own["vec_id"])
        hits += len(set(own["vec_id"]) & set(ids[np.lexsort((ids, -scores))[:5]]))
    assert set(found["query_id"]) == set(asked) and hits >= 0.9 * 5 * len(asked)


def test_vector_links_match_all_pairs(spark):
    rows, ids, frame = vectors(spark)
    found = vector_duplicates(frame).toPandas().set_index("vec_id")
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    group = np.arange(len(ids))
    for _ in range(20):
        group = np.array([group[row].min() for row in linked])
    assert len(found) == 905 and (found.loc[ids, "n_links"].to_numpy() == linked.sum(axis=1) - 1).all()
    assert (found.loc[ids, "component_id"].to_numpy() == ids[group]).all()
    assert (found.loc[[520, 900, 901, 902, 903, 904], "n_links"] == 0).all()


def test_empty_vectors_and_mixes(spark):
    _, _, frame = vectors(spark)
    assert vector_duplicates(frame.limit(0)).count() == 0 and nearest_neighbors(frame.limit(0), frame).count() == 0
    docs = table(spark, ODD)
    assert mix_plan(docs.limit(0)).count() == 0 and pack(docs.limit(0)).count() == 0
    assert mix_plan(docs.unionByName(docs)).count() == 2 * len(ODD)


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_root)
        assert after.columns == docs.columns and after.count() > 0.5 * docs.count(), name


def test_memory_of_a_search_follows_its_results_not_the_leaves_visited():
    rng, n = np.random.default_rng(1), 4000
    vectors = lambda rows: list(rng.normal(size=(rows, 8)).astype(np.float32))
    asked = pd.DataFrame({"id": -1 - np.arange(n), "vector": vectors(n), "leaves": [np.arange(32)] * n})
    near = pd.DataFrame({"id": np.arange(960), "leaf": np.arange(960) % 32, "vector": vectors(960)})
    tracemalloc.start()
    found = _best(asked, near, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 20 * n and peak < 100e6
    scores = np.stack(asked["vector"]).astype(float) @ np.stack(near["vector"]).astype(float).T
    assert np.allclose(found.sort_values(["query_id", "score"], ascending=False)["score"].to_numpy().reshape(n, 20), -np.sort(-scores, axis=1)[:, :20])
