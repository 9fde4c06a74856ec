"""Clean demand: imputed labels with pair-level pricing attached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import KEY
from shelfwise.operators.skew import HOT_SHARE, salted_left_join

IMPUTED_LABELS = ("seasonality_factors", "external_factors")
UNKNOWN = "Unknown"

CLEAN_DEMAND_COLUMNS = (
    "product_id", "date", "store_id", "sales_quantity", "price", "promotions",
    "seasonality_factors", "external_factors", "demand_trend", "customer_segments",
    "price_opt", "competitor_prices", "elasticity_index", "has_pricing_data",
)


def impute_unknown(demand: DataFrame) -> DataFrame:
    """Demand with NULL seasonality and external factors replaced by 'Unknown'."""
    return demand.fillna(UNKNOWN, subset=list(IMPUTED_LABELS))


def imputed_counts(demand: DataFrame) -> DataFrame:
    """How many values impute_unknown fills, per column: (column_name, filled)."""
    counts = demand.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in IMPUTED_LABELS])
    return counts.unpivot([], list(IMPUTED_LABELS), "column_name", "filled")


def pair_means() -> list:
    """The unrounded means that a demand row gets from its pair's pricing."""
    return [
        F.avg("price").alias("price_opt"),
        F.avg("competitor_prices").alias("competitor_prices"),
        F.avg("elasticity_index").alias("elasticity_index"),
    ]


def pricing_by_pair(pricing: DataFrame) -> DataFrame:
    """One row per (product, store) with the unrounded mean price, competitor price and elasticity.

    Rows with a NULL product or store are dropped. Aggregating before the
    join keeps a repeated pricing pair from multiplying demand rows.
    """
    return (
        pricing.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy(*KEY)
        .agg(*pair_means())
    )


def enrich_with_pricing(
    demand: DataFrame,
    pricing: DataFrame,
    hot_share: float | None = HOT_SHARE,
    hot_pairs: DataFrame | None = None,
) -> DataFrame:
    """The clean demand table: every demand row, imputed, with its pair's pricing and a flag.

    has_pricing_data is true when the attached price_opt is not NULL, so a
    matched pair whose prices are all NULL is flagged false. Pricing is
    reduced to one row per pair first, so the join never multiplies demand
    rows.

    Pairs with at least hot_share of all demand rows are found with a counting
    pass over the two key columns and salted across tasks. Adaptive
    execution cannot split them here: its skew-join rule needs both join
    inputs to come straight from a shuffle, and the pricing side is
    aggregated after its shuffle. hot_pairs (a hot_keys table computed
    earlier) skips the counting pass, which is how a stream salts;
    hot_share None turns salting off.
    """
    imputed = impute_unknown(demand).drop("received_at")
    joined = salted_left_join(imputed, pricing_by_pair(pricing), list(KEY), hot_share, hot_pairs)
    return joined.select(
        *[c for c in CLEAN_DEMAND_COLUMNS if c != "has_pricing_data"],
        F.col("price_opt").isNotNull().alias("has_pricing_data"),
    )


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row, without a join."""
    columns = [c for f in frames for c in f.columns]
    padded = [
        f.select(*[F.col(c) if c in f.columns else F.lit(None).alias(c) for c in columns]) for f in frames
    ]
    union = padded[0]
    for f in padded[1:]:
        union = union.unionByName(f)
    return union.agg(*[F.max(c).alias(c) for c in columns])


def products_missing_from(child: DataFrame, parent: DataFrame, key: str = "product_id") -> DataFrame:
    """Distinct non-NULL key values of child that equal no key value of parent."""
    child_keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child_keys.join(parent_keys, key, "left_anti")


def pricing_join_coverage(clean: DataFrame, demand: DataFrame, pricing: DataFrame) -> DataFrame:
    """One row: demand rows, rows without pair pricing, and products priced at no store."""
    row_counts = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("has_pricing_data")).alias("rows_without_pricing"),
    )
    missing = products_missing_from(demand, pricing_by_pair(pricing)).agg(
        F.count(F.lit(1)).alias("products_without_pricing")
    )
    return merge_single_rows(row_counts, missing)
