"""Cheap estimates for very large inputs, from mergeable sketches.

Each sketch is built map-side with a fixed size, merged in a single small
shuffle, and never holds the distinct values themselves, so memory stays
bounded however many products there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import merge_single_rows

# Theta sketch size (log2 of nominal entries): exact up to 2^20 distinct
# values; beyond, a difference that holds 1% of them has about 1% relative
# standard error. A sketch takes up to 16 MB.
THETA_LG_ENTRIES = 20
# HLL sketch size (log2 of buckets): about 0.8% relative standard error.
HLL_LG_K = 14


def approx_product_coverage(demand: DataFrame, pricing: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """One row: estimated distinct demand products, those with no pricing at any store, and their share.

    The missing count is a theta-sketch set difference (demand not pricing),
    so it is estimated directly rather than by subtracting two estimates.
    """
    d = demand.agg(F.theta_sketch_agg(F.col("product_id"), lg_entries).alias("_demand"))
    p = pricing.agg(F.theta_sketch_agg(F.col("product_id"), lg_entries).alias("_pricing"))
    both = merge_single_rows(d, p)
    demand_products = F.theta_sketch_estimate(F.col("_demand")).cast("double")
    missing = F.theta_sketch_estimate(F.theta_difference(F.col("_demand"), F.col("_pricing"))).cast("double")
    return both.select(
        demand_products.alias("demand_products"),
        missing.alias("missing_products"),
        F.try_divide(missing, F.when(demand_products > 0, demand_products)).alias("share"),
    )


def approx_products_per_store(demand: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per store (NULL included): estimated distinct products with demand rows, and the exact row count."""
    return demand.groupBy("store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("product_id"), lg_k)).cast("double").alias("products"),
        F.count(F.lit(1)).alias("rows"),
    )
