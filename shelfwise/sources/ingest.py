"""Typed ingestion of the raw tables.

One output row per delivered row: nothing is dropped or deduplicated. Text
measures become doubles or NULL, date text becomes dates or NULL, the
promotion flag becomes a boolean, and missing-value tokens in the label
columns become NULL. Each function is a single projection, so Spark fuses it
with the scan and with whatever consumes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import null_missing_tokens, parse_iso_date, parse_number, yes_no_flag
from shelfwise.sources.raw import DEMAND, INVENTORY, PRICING

DEMAND_LABELS = ("seasonality_factors", "external_factors", "demand_trend", "customer_segments")
DEMAND_MEASURES = ("sales_quantity", "price")
INVENTORY_MEASURES = (
    "stock_levels", "supplier_lead_time_days", "stockout_frequency", "reorder_point",
    "warehouse_capacity", "order_fulfillment_time_days",
)
PRICING_MEASURES = (
    "price", "competitor_prices", "discounts", "sales_volume", "customer_reviews",
    "return_rate_pct", "storage_cost", "elasticity_index",
)

# Measures parsed as numbers and columns parsed as dates, per raw table.
NUMBER_COLUMNS = {DEMAND: DEMAND_MEASURES, INVENTORY: INVENTORY_MEASURES, PRICING: PRICING_MEASURES}
DATE_COLUMNS = {DEMAND: ("date",), INVENTORY: ("expiry_date",), PRICING: ()}

DEMAND_COLUMNS = (
    "product_id", "date", "store_id", "sales_quantity", "price", "promotions",
    *DEMAND_LABELS, "received_at",
)
INVENTORY_COLUMNS = (
    "product_id", "store_id", "stock_levels", "supplier_lead_time_days", "stockout_frequency",
    "reorder_point", "expiry_date", "warehouse_capacity", "order_fulfillment_time_days",
)
PRICING_COLUMNS = ("product_id", "store_id", *PRICING_MEASURES)


def _identifier(df: DataFrame, name: str) -> Column:
    """An identifier as bigint: passed through when already typed, cast when delivered as text."""
    field = df.schema[name]
    if isinstance(field.dataType, T.LongType):
        return F.col(name)
    return F.col(name).try_cast("bigint").alias(name)


def _require(df: DataFrame, table: str, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing column(s) {', '.join(missing)}")


def ingest_demand(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed demand rows: ISO dates, numeric quantity and price, Yes/No promotions, cleaned labels.

    Columns named in extra follow as they are.
    """
    _require(raw, DEMAND, DEMAND_COLUMNS)
    return raw.select(
        _identifier(raw, "product_id"),
        parse_iso_date("date").alias("date"),
        _identifier(raw, "store_id"),
        parse_number("sales_quantity").alias("sales_quantity"),
        parse_number("price").alias("price"),
        yes_no_flag("promotions").alias("promotions"),
        *[null_missing_tokens(c).alias(c) for c in DEMAND_LABELS],
        F.col("received_at").cast("timestamp").alias("received_at"),
        *extra,
    )


def settle_redeliveries(raw: DataFrame) -> DataFrame:
    """Typed demand rows with repeated and corrected deliveries of one observation reduced to the latest.

    Deliveries of one observation agree in every delivered text but the quantity. The latest decides, even
    if its quantity is unreadable; among equally late ones the largest quantity does. deliveries counts them.
    """
    _require(raw, DEMAND, DEMAND_COLUMNS)
    same = [c for c in DEMAND_COLUMNS if c not in ("sales_quantity", "received_at")]
    delivery = F.struct("received_at", parse_number("sales_quantity").alias("units"), "sales_quantity")
    latest = raw.groupBy(*same).agg(F.max(delivery).alias("latest"), F.count(F.lit(1)).alias("deliveries"))
    return ingest_demand(latest.select(*same, "latest.received_at", "latest.sales_quantity", "deliveries"), ("deliveries",))


def ingest_inventory(raw: DataFrame) -> DataFrame:
    """Typed inventory rows: six numeric stock measures and an ISO expiry date."""
    _require(raw, INVENTORY, INVENTORY_COLUMNS)
    out = []
    for c in INVENTORY_COLUMNS:
        if c in ("product_id", "store_id"):
            out.append(_identifier(raw, c))
        elif c == "expiry_date":
            out.append(parse_iso_date(c).alias(c))
        else:
            out.append(parse_number(c).alias(c))
    return raw.select(*out)


def ingest_pricing(raw: DataFrame) -> DataFrame:
    """Typed pricing rows: whichever of the eight measures are present, as numbers.

    A delivered 'return_rate_%' column is taken as return_rate_pct. A measure
    absent from the delivery is absent from the result.
    """
    if "return_rate_%" in raw.columns and "return_rate_pct" not in raw.columns:
        raw = raw.withColumnRenamed("return_rate_%", "return_rate_pct")
    _require(raw, PRICING, ("product_id", "store_id"))
    out = [_identifier(raw, "product_id"), _identifier(raw, "store_id")]
    out += [parse_number(c).alias(c) for c in PRICING_MEASURES if c in raw.columns]
    return raw.select(*out)


INGESTERS = {DEMAND: ingest_demand, INVENTORY: ingest_inventory, PRICING: ingest_pricing}
