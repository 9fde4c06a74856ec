"""Salted joins give the same rows as a plain join, with hot keys spread over buckets."""

from pyspark.sql import functions as F

from shelfwise.operators import cleaning, skew
from shelfwise.plans import jobs
from shelfwise.sources.raw import DEMAND, PRICING
from tests.compare import mismatches, rows_of


def test_salted_enrich_equals_plain(spark, data_root):
    source = f"{data_root}/odd"
    demand, pricing = jobs.ingested(spark, source, DEMAND), jobs.ingested(spark, source, PRICING)
    hot = skew.hot_keys(demand, ["product_id", "store_id"], 0.01).collect()
    assert hot, "the odd-rows table has pairs with a hundredth of the rows"
    plain = cleaning.enrich_with_pricing(demand, pricing, hot_share=None)
    salted = cleaning.enrich_with_pricing(demand, pricing, hot_share=0.01)
    assert mismatches(rows_of(salted), rows_of(plain)) == []


def test_salt_buckets_cover_hot_key(spark):
    left = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    left = left.unionByName(spark.createDataFrame([(2, 5), (None, 7)], "k long, v long"))
    right = spark.createDataFrame([(1, "a"), (2, "b")], "k long, label string")
    joined = skew.salted_left_join(left, right, ["k"], share=0.1)
    rows = joined.collect()
    assert len(rows) == 1002
    assert sum(1 for r in rows if r["label"] == "a") == 1000
    assert [r["label"] for r in rows if r["k"] is None] == [None]
    buckets = skew.hot_keys(left, ["k"], 0.1).collect()
    assert [(r["k"], r["_salt_buckets"]) for r in buckets] == [(1, 10)]


def test_default_enrichment_salts_hot_pairs(spark, data_root):
    source = f"{data_root}/odd"
    demand, pricing = jobs.ingested(spark, source, DEMAND), jobs.ingested(spark, source, PRICING)
    salted = cleaning.enrich_with_pricing(demand, pricing, hot_share=0.01)
    text = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in text
    plain = cleaning.enrich_with_pricing(demand, pricing, hot_share=None)
    assert "_salt" not in plain._jdf.queryExecution().optimizedPlan().toString()


def test_clean_job_counts_agree_with_and_without_salting(spark, data_root, scratch):
    from shelfwise.sources.warehouse import Warehouse

    source = f"{data_root}/odd"
    salted = jobs.run_clean(spark, source, Warehouse(spark, f"{scratch}/salted_wh"), hot_share=0.01).first()
    plain = jobs.run_clean(spark, source, Warehouse(spark, f"{scratch}/plain_wh"), hot_share=None).first()
    assert salted == plain
    assert salted["seasonality_filled"] > 0 and salted["rows_without_pricing"] > 0


def test_rows_without_keys_are_spread(spark):
    left = spark.range(5000).select(F.lit(None).cast("long").alias("k"), F.col("id").alias("v"))
    right = spark.createDataFrame([(1, "a")], "k long, label string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in skew.salted_left_join(left, right, ["k"]).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 5000 and max(sizes) < 1500
