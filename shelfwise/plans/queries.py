"""Named queries over a folder of raw tables.

Every function takes (spark, data_dir), where data_dir holds the raw
demand_forecasting, inventory_monitoring and pricing_optimization tables as
Parquet, and returns a DataFrame. Queries that store a table write it into a
warehouse folder under the session's SQL warehouse, named after data_dir,
and return the stored rows read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import approx, cleaning, features, history, marts
from shelfwise.plans import jobs
from shelfwise.session import apply_settings, warehouse_root
from shelfwise.sources import ingest
from shelfwise.sources.ingest import DATE_COLUMNS, NUMBER_COLUMNS
from shelfwise.sources.raw import DEMAND, INVENTORY, PRICING, RAW_TABLES, read_raw
from shelfwise.sources.warehouse import Warehouse, publish_view
from shelfwise.functions.text import parse_iso_date, parse_number, yes_no_flag


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse folder for tables built from data_dir.

    It is named after the full path and the state of the raw tables, so other
    folders and changed input get a warehouse of their own.
    """
    apply_settings(spark)
    name = os.path.basename(data_dir.rstrip("/")) or "data"
    return Warehouse(spark, f"{warehouse_root(spark)}/{name}-{_input_version(spark, data_dir)}")


def _input_version(spark: SparkSession, data_dir: str) -> str:
    state = [data_dir.rstrip("/")]
    for table in RAW_TABLES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            state += [table, str(fs.getContentSummary(path).getLength()), str(fs.getFileStatus(path).getModificationTime())]
    return hashlib.sha256("|".join(state).encode()).hexdigest()[:12]


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    apply_settings(spark)
    return read_raw(spark, data_dir, table)


def _typed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    apply_settings(spark)
    return jobs.ingested(spark, data_dir, table)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich_with_pricing(_typed(spark, data_dir, DEMAND), _typed(spark, data_dir, PRICING))


def _unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed demand rows for marts that need no pricing."""
    return cleaning.impute_unknown(_typed(spark, data_dir, DEMAND))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.demand_features(_clean(spark, data_dir))


def _dated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and labels of the feature table, which has one row for each demand row."""
    return _typed(spark, data_dir, DEMAND).select("date", features.LABEL)


def _stored(spark: SparkSession, data_dir: str, df: DataFrame, name: str, rebalance: bool = True) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    wh.write(df, name, rebalance=rebalance)
    return wh.read(name, df.columns)


def _stored_mart(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    jobs.store_mart(wh, df, name)
    return jobs.read_mart(wh, name)


# Ingestion and parsing.

def ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed demand rows, stored whole as demand_forecasting."""
    return _stored(spark, data_dir, _typed(spark, data_dir, DEMAND), DEMAND)


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed inventory rows, stored whole as inventory_monitoring."""
    return _stored(spark, data_dir, _typed(spark, data_dir, INVENTORY), INVENTORY)


def ingest_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pricing rows, stored whole as pricing_optimization."""
    return _stored(spark, data_dir, _typed(spark, data_dir, PRICING), PRICING)


def _text_counts(df: DataFrame, table: str, columns) -> DataFrame:
    """(table_name, column_name, raw_text, rows) for each distinct delivered text of the columns."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "raw_text")
    return (
        long.groupBy("column_name", "raw_text")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table_name", F.lit(table))
    )


def parse_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct delivered date text parses, with row counts.

    Texts are counted first and parsed once per distinct text.
    """
    parts = [_text_counts(_raw(spark, data_dir, t), t, DATE_COLUMNS[t]) for t in (DEMAND, INVENTORY)]
    texts = parts[0].unionByName(parts[1])
    return texts.select(
        F.col("column_name").alias("source_column"),
        "raw_text",
        parse_iso_date("raw_text").alias("parsed"),
        "rows",
    )


def parse_number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct delivered measure text parses to a number, per table and column."""
    out = None
    for t in RAW_TABLES:
        part = _text_counts(_raw(spark, data_dir, t), t, NUMBER_COLUMNS[t])
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "raw_text", parse_number("raw_text").alias("parsed"), "rows")


def map_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct delivered promotions text maps to a flag, with row counts."""
    counts = _raw(spark, data_dir, DEMAND).groupBy(F.col("promotions").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("raw_text", yes_no_flag("raw_text").alias("flag"), "rows")


def settle_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand observations as last delivered, with the number of their deliveries."""
    return ingest.settle_redeliveries(_raw(spark, data_dir, DEMAND))


# Cleaning.

def impute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per imputed label column, the number of NULLs filled with 'Unknown'."""
    return cleaning.imputed_counts(_typed(spark, data_dir, DEMAND))


def pricing_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing reduced to one row per product and store, with unrounded means."""
    return cleaning.pricing_by_pair(_typed(spark, data_dir, PRICING))


def enrich_with_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean demand table: every demand row with pair pricing and a pricing flag."""
    return _clean(spark, data_dir)


def pricing_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand rows without pair pricing and demand products priced at no store."""
    demand = _typed(spark, data_dir, DEMAND)
    pricing = _typed(spark, data_dir, PRICING)
    return cleaning.pricing_join_coverage(cleaning.enrich_with_pricing(demand, pricing), demand, pricing)


def stg_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the stored pricing table, published as stg_pricing_optimization."""
    wh = warehouse_for(spark, data_dir)
    if not wh.exists(PRICING):
        ingest_pricing(spark, data_dir)
    return wh.publish("stg_pricing_optimization", PRICING, marts.stg_pricing)


def stg_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand staging view over the clean rows, published as stg_demand_forecasting."""
    return publish_view(marts.stg_demand(_clean(spark, data_dir)), "stg_demand_forecasting")


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory staging view, published as stg_inventory_monitoring."""
    return publish_view(marts.stg_inventory(_typed(spark, data_dir, INVENTORY)), "stg_inventory_monitoring")


# Marts.

def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales mart, stored whole as agg_weekly_sales."""
    return _stored_mart(spark, data_dir, marts.weekly_sales(_unpriced(spark, data_dir)), jobs.WEEKLY)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales mart with the dominant trend, stored whole as agg_monthly_sales."""
    return _stored_mart(spark, data_dir, marts.monthly_sales(_unpriced(spark, data_dir)), jobs.MONTHLY)


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and store: units, price, revenue, elasticity, promotion and coverage counts."""
    return marts.demand_summary_from_sources(_typed(spark, data_dir, DEMAND), _typed(spark, data_dir, PRICING))


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and store: rounded means of the stock measures."""
    return marts.inventory_summary(_typed(spark, data_dir, INVENTORY))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and store: rounded means of the pricing measures."""
    return marts.pricing_summary(_typed(spark, data_dir, PRICING))


def product_store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-store overview mart, stored whole as mart_product_store_overview."""
    overview = marts.overview_from_sources(*[_typed(spark, data_dir, t) for t in (DEMAND, INVENTORY, PRICING)])
    return _stored_mart(spark, data_dir, overview, jobs.OVERVIEW)


# Checks.


# Features and split.

def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, stored whole as fct_demand_features."""
    return _stored(spark, data_dir, _features(spark, data_dir), jobs.FEATURES)


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator column the one-hot encoding creates, with case clashes flagged."""
    return features.one_hot_vocabulary(_features(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's inputs, each marked numeric or categorical, in feature-table order."""
    clean = cleaning.enrich_with_pricing(_typed(spark, data_dir, DEMAND), _typed(spark, data_dir, PRICING), hot_share=None)
    return features.feature_list(spark, features.demand_features(clean))


# Planning.

def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product, store and date, with lags and rolling sums of the pair's earlier dates."""
    return history.demand_lag_features(_typed(spark, data_dir, DEMAND))


def estimate_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price elasticity from its own sales, beside the listed one."""
    return history.estimate_elasticity(_typed(spark, data_dir, DEMAND), _typed(spark, data_dir, PRICING))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units expected per product and store in the three months from October 2024, beside what sold."""
    return history.forecast_demand(_typed(spark, data_dir, DEMAND))


# Estimates.

def approx_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated demand products and those priced at no store, from theta sketches."""
    return approx.approx_product_coverage(_typed(spark, data_dir, DEMAND), _typed(spark, data_dir, PRICING))


def approx_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per store, with exact row counts."""
    return approx.approx_products_per_store(_raw(spark, data_dir, DEMAND))


# Jobs.

def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three typed tables; rows stored per table."""
    return jobs.run_ingest(spark, data_dir, warehouse_for(spark, data_dir))


def run_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean demand table and typed inventory and pricing; coverage summary."""
    return jobs.run_clean(spark, data_dir, warehouse_for(spark, data_dir))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingested tables and publish a Markdown report; the findings."""
    return jobs.run_quality_report(spark, data_dir, warehouse_for(spark, data_dir))


def run_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then build and store the marts and run the seventeen data tests."""
    wh = warehouse_for(spark, data_dir)
    jobs.run_clean(spark, data_dir, wh)
    return jobs.run_marts(spark, wh).tests


def failing_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows that fail a declared data test, each with the names of all tests it fails."""
    run_marts(spark, data_dir)
    return jobs.store_failing_rows(spark, warehouse_for(spark, data_dir))


def _with_features(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = warehouse_for(spark, data_dir)
    jobs.run_features(spark, data_dir, wh)
    return wh


def run_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table with its label columns one-hot encoded."""
    return jobs.run_encode(spark, _with_features(spark, data_dir))


def run_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored feature table at the 80% row position; a summary per side."""
    return jobs.run_split(spark, _with_features(spark, data_dir))


def run_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the full demand model; the four test metrics."""
    wh = _with_features(spark, data_dir)
    jobs.run_split(spark, wh)
    return jobs.run_training(spark, wh).metrics


def _with_split(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = _with_features(spark, data_dir)
    jobs.run_split(spark, wh)
    return wh


def tune_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of the demand model with their validation errors; the best one is refitted and saved."""
    return jobs.run_tuning(spark, _with_split(spark, data_dir)).settings


def encode_labels_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean sales that stand for each label value in the stored train and test tables."""
    return jobs.run_label_encoding(spark, _with_split(spark, data_dir))


def _trained(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse with a model trained on this state of the input, training one if there is none."""
    wh = warehouse_for(spark, data_dir)
    if not wh.exists(jobs.MODEL):
        run_training(spark, data_dir)
    return wh


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with the saved model."""
    return jobs.score_demand(spark, _trained(spark, data_dir))
