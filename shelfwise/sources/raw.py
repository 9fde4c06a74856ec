"""Readers for the raw retail deliveries.

Raw tables arrive as Parquet or as CSV files with free-form headers. Either
way every measure is read as text, exactly as delivered, and headers are
normalised into column names; the ingest jobs do the parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_header, normalize_header_text

DEMAND = "demand_forecasting"
INVENTORY = "inventory_monitoring"
PRICING = "pricing_optimization"
RAW_TABLES = (DEMAND, INVENTORY, PRICING)

# Raw columns of each table, in delivery order, after header normalisation.
RAW_COLUMNS = {
    DEMAND: [
        "product_id", "date", "store_id", "sales_quantity", "price", "promotions",
        "seasonality_factors", "external_factors", "demand_trend", "customer_segments",
        "received_at",
    ],
    INVENTORY: [
        "product_id", "store_id", "stock_levels", "supplier_lead_time_days", "stockout_frequency",
        "reorder_point", "expiry_date", "warehouse_capacity", "order_fulfillment_time_days",
    ],
    PRICING: [
        "product_id", "store_id", "price", "competitor_prices", "discounts", "sales_volume",
        "customer_reviews", "return_rate_pct", "storage_cost", "elasticity_index",
    ],
}

# Delivered column types: identifiers and the delivery time are typed,
# everything else is text.
_TYPED = {"product_id": T.LongType(), "store_id": T.LongType(), "received_at": T.TimestampType()}


def raw_schema(table: str) -> T.StructType:
    """Schema of a raw table: typed identifiers, text measures."""
    return T.StructType(
        [T.StructField(c, _TYPED.get(c, T.StringType()), True) for c in RAW_COLUMNS[table]]
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule: stripped, lower case, '_' for spaces, no brackets.

    A '%' survives ('Return Rate (%)' becomes 'return_rate_%'); the staging
    step renames that one column.
    """
    return df.toDF(*[normalize_header_text(c) for c in df.columns])


def header_mapping(headers: DataFrame, header_col: str = "raw_header") -> DataFrame:
    """(raw_header, column_name) for a table of source headers, by the header rule."""
    return headers.select(
        F.col(header_col).alias("raw_header"), normalize_header(F.col(header_col)).alias("column_name")
    )


def table_path(base_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{table}.{fmt}" if fmt == "parquet" else f"{base_dir.rstrip('/')}/{table}"


def read_raw(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from base_dir as delivered, with normalised column names.

    Parquet is read with its own schema. CSV is read as text with a header row
    and double-quote escapes; identifiers stay text until ingest casts them.
    """
    if fmt == "parquet":
        df = spark.read.parquet(table_path(base_dir, table))
    elif fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(table_path(base_dir, table, "csv"))
        )
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    return normalize_columns(df)


def read_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three raw tables by name."""
    return {t: read_raw(spark, base_dir, t, fmt) for t in RAW_TABLES}
