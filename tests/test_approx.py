"""Sketch-based estimates stay within 3% of the exact counts."""

from pyspark.sql import functions as F

from shelfwise.operators import approx, cleaning
from shelfwise.plans import jobs
from shelfwise.sources.raw import DEMAND, PRICING, read_raw


def test_product_coverage(spark, data_root):
    source = f"{data_root}/sf0.01"
    demand, pricing = jobs.ingested(spark, source, DEMAND), jobs.ingested(spark, source, PRICING)
    est = approx.approx_product_coverage(demand, pricing).first()
    exact_all = demand.where("product_id IS NOT NULL").select("product_id").distinct().count()
    exact_missing = cleaning.products_missing_from(demand, pricing).count()
    assert abs(est["demand_products"] - exact_all) <= 0.03 * exact_all
    assert abs(est["missing_products"] - exact_missing) <= 0.03 * exact_missing
    assert abs(est["share"] - exact_missing / exact_all) <= 0.03 * exact_missing / exact_all


def test_products_per_store(spark, data_root):
    raw = read_raw(spark, f"{data_root}/sf0.01", DEMAND)
    est = {r["store_id"]: r for r in approx.approx_products_per_store(raw).collect()}
    exact = {
        r["store_id"]: r
        for r in raw.groupBy("store_id").agg(F.count_distinct("product_id").alias("p"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, r in exact.items():
        assert est[k]["rows"] == r["n"]
        assert abs(est[k]["products"] - r["p"]) <= 0.03 * r["p"]
