"""Staging views and the sales marts.

Every mart aggregates with exact decimal sums (see functions.exact), which
Spark combines map-side, so a product-store-period holding a large share of
the rows is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import KEY
from shelfwise.functions.calendar import month_key, week_key
from shelfwise.functions.exact import exact_mean, exact_product_sum, exact_sum, mean_of, rounded_value, sum_again, sum_value
from shelfwise.operators.cleaning import CLEAN_DEMAND_COLUMNS, IMPUTED_LABELS, UNKNOWN, pair_means, pricing_by_pair
from shelfwise.sources.ingest import INVENTORY_COLUMNS, PRICING_COLUMNS

WEEKLY_COLUMNS = (
    "product_id", "store_id", "sales_week", "week_start_approx", "total_units", "avg_price",
    "total_revenue", "promo_days",
)
MONTHLY_COLUMNS = (
    "product_id", "store_id", "sales_month", "total_units", "avg_price", "total_revenue",
    "promo_days", "dominant_demand_trend",
)
DEMAND_SUMMARY_COLUMNS = (
    "product_id", "store_id", "total_units_sold", "avg_demand_price", "total_revenue",
    "avg_elasticity", "promo_days", "rows_with_pricing_data", "total_demand_rows",
)
INVENTORY_SUMMARY_COLUMNS = (
    "product_id", "store_id", "avg_stock_levels", "avg_supplier_lead_time_days",
    "avg_stockout_frequency", "avg_reorder_point", "avg_warehouse_capacity",
)
PRICING_SUMMARY_COLUMNS = (
    "product_id", "store_id", "avg_listed_price", "avg_competitor_price", "avg_discount",
    "avg_pricing_elasticity",
)
OVERVIEW_COLUMNS = (
    *DEMAND_SUMMARY_COLUMNS,
    *INVENTORY_SUMMARY_COLUMNS[2:],
    *PRICING_SUMMARY_COLUMNS[2:],
    "has_inventory_data",
    "has_pricing_summary_data",
)


# Stored layouts. The weekly and monthly marts are partitioned by period and
# the overview by a hash bucket of the pair.
WEEKLY_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("store_id", T.LongType()),
    T.StructField("sales_week", T.StringType()), T.StructField("week_start_approx", T.DateType()),
    T.StructField("total_units", T.DoubleType()), T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()), T.StructField("promo_days", T.LongType()),
])
MONTHLY_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("store_id", T.LongType()),
    T.StructField("sales_month", T.StringType()), T.StructField("total_units", T.DoubleType()),
    T.StructField("avg_price", T.DoubleType()), T.StructField("total_revenue", T.DoubleType()),
    T.StructField("promo_days", T.LongType()), T.StructField("dominant_demand_trend", T.StringType()),
])
OVERVIEW_BUCKETS = 64
BUCKET = "_bucket"


def overview_bucket():
    """The overview's storage bucket: a hash of the pair."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in KEY]), F.lit(OVERVIEW_BUCKETS)).cast("int")


def overview_schema() -> T.StructType:
    """The stored overview: its columns, then the bucket it is partitioned by."""
    types = {
        "product_id": T.LongType(), "store_id": T.LongType(), "promo_days": T.LongType(),
        "rows_with_pricing_data": T.LongType(), "total_demand_rows": T.LongType(),
        "has_inventory_data": T.BooleanType(), "has_pricing_summary_data": T.BooleanType(),
    }
    fields = [T.StructField(c, types.get(c, T.DoubleType())) for c in OVERVIEW_COLUMNS]
    return T.StructType([*fields, T.StructField(BUCKET, T.IntegerType())])


# Stored layout per mart: partition column and read schema.
STORED_LAYOUT = {
    "agg_weekly_sales": ("sales_week", WEEKLY_SCHEMA),
    "agg_monthly_sales": ("sales_month", MONTHLY_SCHEMA),
    "mart_product_store_overview": (BUCKET, None),
}


# Staging: fixed column lists over the stored clean tables.

def stg_demand(clean: DataFrame) -> DataFrame:
    """The 14 clean demand columns, with the imputed labels defaulted to 'Unknown' again."""
    return clean.select(
        *[
            F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) if c in IMPUTED_LABELS else F.col(c)
            for c in CLEAN_DEMAND_COLUMNS
        ]
    )


def stg_inventory(inventory: DataFrame) -> DataFrame:
    """The nine ingested inventory columns in fixed order."""
    return inventory.select(*INVENTORY_COLUMNS)


def stg_pricing(pricing: DataFrame) -> DataFrame:
    """The ten ingested pricing columns in fixed order; return_rate_% is named return_rate_pct."""
    if "return_rate_%" in pricing.columns and "return_rate_pct" not in pricing.columns:
        pricing = pricing.withColumnRenamed("return_rate_%", "return_rate_pct")
    return pricing.select(*PRICING_COLUMNS)


# Period marts.

def period_sums() -> list:
    """Partial sums that combine exactly across levels of aggregation."""
    return [
        exact_sum("sales_quantity").alias("_units"),
        exact_sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        exact_product_sum("sales_quantity", "price").alias("_revenue"),
        F.count_if(F.col("promotions")).alias("promo_days"),
    ]


def finish_period(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("total_units", sum_value(F.col("_units")))
        .withColumn("avg_price", mean_of(F.col("_price_sum"), F.col("_price_n"), 2))
        .withColumn("total_revenue", sum_value(F.col("_revenue"), 2))
    )


def weekly_sales(clean: DataFrame) -> DataFrame:
    """Units, mean price (2 dp), revenue (2 dp) and promotion rows per product, store and week.

    sales_week is the Monday-based 'yyyy-WW' key; week_start_approx is the
    earliest date seen in the group. NULL keys form their own groups.
    """
    grouped = (
        clean.withColumn("sales_week", week_key("date"))
        .groupBy(*KEY, "sales_week")
        .agg(F.min("date").alias("week_start_approx"), *period_sums())
    )
    return finish_period(grouped).select(*WEEKLY_COLUMNS)


def _dominant(label: str, rows: str):
    """The label held by most rows; ties go to the smallest text, and NULL loses ties."""
    return F.min_by(F.col(label), F.struct(-F.col(rows), F.col(label).isNull(), F.col(label)))


def month_trend_parts(clean: DataFrame) -> DataFrame:
    """Per (product, store, month, trend): partial sums and the row count of the trend."""
    return (
        clean.withColumn("sales_month", month_key("date"))
        .groupBy(*KEY, "sales_month", "demand_trend")
        .agg(*period_sums(), F.count(F.lit(1)).alias("_rows"))
    )


def combine_month_trends(per_trend: DataFrame) -> DataFrame:
    """Monthly mart rows from per-trend partial sums: adds them up and picks the dominant trend."""
    per_month = per_trend.groupBy(*KEY, "sales_month").agg(
        sum_again("_units").alias("_units"),
        sum_again("_price_sum").alias("_price_sum"),
        F.sum("_price_n").alias("_price_n"),
        sum_again("_revenue").alias("_revenue"),
        F.sum("promo_days").alias("promo_days"),
        _dominant("demand_trend", "_rows").alias("_trend"),
    )
    keys_present = F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & F.col("sales_month").isNotNull()
    return (
        finish_period(per_month)
        .withColumn("dominant_demand_trend", F.when(keys_present, F.col("_trend")))
        .select(*MONTHLY_COLUMNS)
    )


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Monthly units, mean price, revenue, promotion rows and the dominant demand trend.

    Two aggregation levels: first per (product, store, month, trend), which
    counts each trend and pre-sums the measures map-side, then per (product,
    store, month), which picks the most frequent trend and adds up the sums.
    The second level only sees one row per trend, so a hot month stays cheap.
    The trend is NULL when product, store or month is NULL.
    """
    return combine_month_trends(month_trend_parts(clean))


# Product-store marts.

def demand_summary_parts() -> list:
    """Aggregates per (product, store) that finish_demand_summary turns into the summary."""
    return [
        exact_sum("sales_quantity").alias("_units"),
        exact_sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        exact_product_sum("sales_quantity", "price").alias("_revenue"),
        exact_sum("elasticity_index").alias("_elasticity_sum"),
        F.count("elasticity_index").alias("_elasticity_n"),
        F.count_if(F.col("promotions")).alias("promo_days"),
        F.count_if(F.col("has_pricing_data")).alias("rows_with_pricing_data"),
        F.count(F.lit(1)).alias("total_demand_rows"),
    ]


def finish_demand_summary(parts: DataFrame) -> DataFrame:
    return parts.select(
        *KEY,
        sum_value(F.col("_units")).alias("total_units_sold"),
        mean_of(F.col("_price_sum"), F.col("_price_n"), 2).alias("avg_demand_price"),
        sum_value(F.col("_revenue"), 2).alias("total_revenue"),
        mean_of(F.col("_elasticity_sum"), F.col("_elasticity_n"), 3).alias("avg_elasticity"),
        "promo_days",
        "rows_with_pricing_data",
        "total_demand_rows",
    )


def demand_summary(clean: DataFrame) -> DataFrame:
    """Per (product, store): units, mean price, revenue, mean elasticity, promotion and coverage counts."""
    return finish_demand_summary(clean.groupBy(*KEY).agg(*demand_summary_parts()))


def pair_demand_parts() -> list:
    """Aggregates of raw demand rows per (product, store) that pricing can be attached to later."""
    return [
        exact_sum("sales_quantity").alias("_units"),
        exact_sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        exact_product_sum("sales_quantity", "price").alias("_revenue"),
        F.count_if(F.col("promotions")).alias("promo_days"),
        F.count(F.lit(1)).alias("total_demand_rows"),
    ]


def summary_with_pricing(parts: DataFrame, pricing: DataFrame) -> DataFrame:
    """Finish pair_demand_parts into demand_summary rows by attaching each pair's pricing."""
    pairs = pricing_by_pair(pricing).select(*KEY, "price_opt", "elasticity_index")
    return parts.join(pairs, list(KEY), "left").select(*_summary_columns())


def _summary_columns() -> list:
    """The demand summary of a pair from its pair_demand_parts and its unrounded pricing means."""
    return [
        *KEY,
        sum_value(F.col("_units")).alias("total_units_sold"),
        mean_of(F.col("_price_sum"), F.col("_price_n"), 2).alias("avg_demand_price"),
        sum_value(F.col("_revenue"), 2).alias("total_revenue"),
        rounded_value("elasticity_index", 3).alias("avg_elasticity"),
        "promo_days",
        F.when(F.col("price_opt").isNotNull(), F.col("total_demand_rows")).otherwise(F.lit(0)).cast("bigint")
        .alias("rows_with_pricing_data"),
        "total_demand_rows",
    ]


def demand_summary_from_sources(demand: DataFrame, pricing: DataFrame) -> DataFrame:
    """demand_summary of the clean rows, computed without joining every demand row to pricing.

    Every demand row of a pair carries the same attached pricing, so demand is
    aggregated per pair first (combined map-side, which also shrinks hot pairs
    before any shuffle), and the pair's pricing is joined afterwards, one row
    to one row: the mean attached elasticity is the pair's elasticity and the
    rows with pricing are all of the pair's rows when it has a price.
    """
    return summary_with_pricing(demand.groupBy(*KEY).agg(*pair_demand_parts()), pricing)


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Per (product, store): rounded means of the five stock measures; repeated rows each count."""
    return inventory.groupBy(*KEY).agg(
        exact_mean("stock_levels", 1).alias("avg_stock_levels"),
        exact_mean("supplier_lead_time_days", 1).alias("avg_supplier_lead_time_days"),
        exact_mean("stockout_frequency", 2).alias("avg_stockout_frequency"),
        exact_mean("reorder_point", 1).alias("avg_reorder_point"),
        exact_mean("warehouse_capacity", 1).alias("avg_warehouse_capacity"),
    )


def pricing_summary(pricing: DataFrame) -> DataFrame:
    """Per (product, store): rounded means of listed price, competitor price, discount, elasticity."""
    return pricing.groupBy(*KEY).agg(*_listed_means())


def _listed_means() -> list:
    return [
        exact_mean("price", 2).alias("avg_listed_price"),
        exact_mean("competitor_prices", 2).alias("avg_competitor_price"),
        exact_mean("discounts", 2).alias("avg_discount"),
        exact_mean("elasticity_index", 3).alias("avg_pricing_elasticity"),
    ]


def attach_position(summary: DataFrame, inventory: DataFrame, pricing: DataFrame) -> DataFrame:
    """Demand summary rows with their pair's inventory and pricing summaries and coverage flags.

    All three inputs are aggregated by (product, store), so each join matches
    at most one row and the joins reuse the aggregation's hash partitioning.
    """
    joined = (
        summary.join(inventory_summary(inventory), list(KEY), "left")
        .join(pricing_summary(pricing), list(KEY), "left")
    )
    return _with_coverage(joined)


def _with_coverage(joined: DataFrame) -> DataFrame:
    return (
        joined.withColumn("has_inventory_data", F.col("avg_stock_levels").isNotNull())
        .withColumn("has_pricing_summary_data", F.col("avg_listed_price").isNotNull())
        .select(*OVERVIEW_COLUMNS)
    )


def overview_from_parts(parts: DataFrame, inventory: DataFrame, pricing: DataFrame) -> DataFrame:
    """The overview from pair_demand_parts per pair, with pricing aggregated once for all its columns."""
    means = pricing.groupBy(*KEY).agg(*pair_means(), *_listed_means())
    summary = parts.join(means, list(KEY), "left").select(*_summary_columns(), *PRICING_SUMMARY_COLUMNS[2:])
    return _with_coverage(summary.join(inventory_summary(inventory), list(KEY), "left"))


def overview_from_sources(demand: DataFrame, inventory: DataFrame, pricing: DataFrame) -> DataFrame:
    """product_store_overview without joining single demand rows to pricing."""
    return overview_from_parts(demand.groupBy(*KEY).agg(*pair_demand_parts()), inventory, pricing)


def product_store_overview(clean: DataFrame, inventory: DataFrame, pricing: DataFrame) -> DataFrame:
    """One row per (product, store) seen in demand: what sold, plus stock and pricing position."""
    return attach_position(demand_summary(clean), inventory, pricing)


__all__ = [
    "attach_position",
    "combine_month_trends",
    "demand_summary_from_sources",
    "pair_demand_parts",
    "summary_with_pricing",
    "demand_summary_parts",
    "finish_demand_summary",
    "finish_period",
    "month_trend_parts",
    "overview_from_parts",
    "overview_from_sources",
    "period_sums",
    "demand_summary",
    "inventory_summary",
    "monthly_sales",
    "pricing_summary",
    "product_store_overview",
    "stg_demand",
    "stg_inventory",
    "stg_pricing",
    "weekly_sales",
]
