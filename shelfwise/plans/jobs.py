"""End-to-end jobs: ingest, clean, quality report, marts, encoding, split and training.

Each job reads its inputs, writes its tables whole into a Warehouse and
returns a small report DataFrame. Reruns replace every table they write, so
a job that stopped part-way is simply run again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise import KEY
from shelfwise.operators import cleaning, features, marts, metrics, model, quality, split
from shelfwise.operators.skew import HOT_SHARE, hot_keys
from shelfwise.sources.ingest import INGESTERS
from shelfwise.sources.raw import DEMAND, INVENTORY, PRICING, RAW_TABLES, read_raw
from shelfwise.sources.warehouse import Warehouse

log = logging.getLogger("shelfwise")

CLEAN = "demand_forecasting_clean"
WEEKLY = "agg_weekly_sales"
MONTHLY = "agg_monthly_sales"
OVERVIEW = "mart_product_store_overview"
FEATURES = "fct_demand_features"
ENCODED = "fct_demand_features_encoded"
VOCABULARY = "one_hot_vocabulary"
TRAIN = "train"
TEST = "test"
MODEL = "demand_model"
TUNED_MODEL = "tuned_demand_model"
LABEL_SALES = "sales_by_label"
TRAIN_BY_SALES = "train_by_sales"
TEST_BY_SALES = "test_by_sales"


def store_mart(wh: Warehouse, df: DataFrame, name: str) -> int:
    """Replace a mart whole in its stored layout (see marts.STORED_LAYOUT); returns rows written."""
    partition_col, _ = marts.STORED_LAYOUT[name]
    if partition_col == marts.BUCKET:
        df = df.withColumn(marts.BUCKET, marts.overview_bucket())
    return wh.write(df, name, partition_by=[partition_col])


def read_mart(wh: Warehouse, name: str) -> DataFrame:
    """A stored mart with its declared column types and order."""
    _, schema = marts.STORED_LAYOUT[name]
    schema = schema or marts.overview_schema()
    columns = [c for c in schema.fieldNames() if c != marts.BUCKET]
    return wh.read(name, columns, schema=schema)


def ingested(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A raw table read from source_dir and parsed into its typed form."""
    return INGESTERS[table](read_raw(spark, source_dir, table, fmt))


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_ingest(spark: SparkSession, source_dir: str, wh: Warehouse, fmt: str = "parquet") -> DataFrame:
    """Ingest the three raw tables and store each typed table whole; (table_name, rows) per table."""
    rows = []
    for table in RAW_TABLES:
        n = wh.write(ingested(spark, source_dir, table, fmt), table)
        log.info("stored %s: %d rows", table, n)
        rows.append((table, n))
    return _report(spark, rows, "table_name string, rows bigint")


def run_clean(spark: SparkSession, source_dir: str, wh: Warehouse, fmt: str = "parquet",
              hot_share: float | None = HOT_SHARE) -> DataFrame:
    """Impute, attach pair pricing, store the clean demand table and typed inventory and pricing.

    Also exports the clean table as CSV. Returns one coverage row: rows,
    seasonality_filled, external_filled, rows_without_pricing,
    products_without_pricing. The filled and unpriced counts are observed
    while the clean table is written; only the two key columns are read
    before that, to find hot pairs.
    """
    demand = ingested(spark, source_dir, DEMAND, fmt)
    wh.write(ingested(spark, source_dir, INVENTORY, fmt), INVENTORY)
    wh.write(ingested(spark, source_dir, PRICING, fmt), PRICING)
    pricing = wh.read(PRICING)
    # Counted before the observed read, which must see every row once.
    hot_pairs = None if hot_share is None else hot_keys(demand, list(KEY), hot_share)
    obs = Observation("imputed")
    observed = demand.observe(
        obs, *[F.count_if(F.col(c).isNull()).alias(c) for c in cleaning.IMPUTED_LABELS]
    )
    n = wh.write(
        cleaning.enrich_with_pricing(observed, pricing, hot_share, hot_pairs),
        CLEAN,
        rows_without_pricing=~F.col("has_pricing_data"),
    )
    unpriced = wh.last_counts["rows_without_pricing"]
    filled = obs.get
    clean = wh.read(CLEAN)
    wh.export_csv(clean, CLEAN)
    missing = cleaning.products_missing_from(clean, cleaning.pricing_by_pair(pricing)).count()
    log.info("stored %s: %d rows", CLEAN, n)
    return _report(
        spark,
        [(n, int(filled["seasonality_factors"]), int(filled["external_factors"]), unpriced, missing)],
        "rows bigint, seasonality_filled bigint, external_filled bigint, rows_without_pricing bigint, "
        "products_without_pricing bigint",
    )


def run_quality_report(spark: SparkSession, source_dir: str, wh: Warehouse, fmt: str = "parquet",
                       notes: dict[tuple[str, str, str | None], str] | None = None) -> DataFrame:
    """Store the ingested tables, profile them, and write a Markdown report; never fails on findings.

    The report ends with the issues that notes resolve (see quality.quality_resolutions).
    """
    for table in RAW_TABLES:
        wh.write(ingested(spark, source_dir, table, fmt), table)
    findings = quality.quality_findings({t: wh.read(t) for t in RAW_TABLES})
    rows = findings.collect()
    findings = spark.createDataFrame(rows, findings.schema)
    resolved = quality.quality_resolutions(findings, notes).where("resolution is not null").collect()
    report = quality.quality_report_markdown(rows, [f"{r.table_name} {r.check} {r.column_name or 'rows'}: {r.resolution}" for r in resolved])
    spark.createDataFrame([(report,)], "value string").coalesce(1).write.text(wh.new_version("data_quality_report"))
    return findings


@dataclass
class MartRun:
    tests: DataFrame
    failed: bool


def run_marts(spark: SparkSession, wh: Warehouse) -> MartRun:
    """Publish the staging views, store the four marts whole, then run the declared tests.

    The run counts as failed when any test finds violations; the marts are
    stored either way.
    """
    stg_d = wh.publish("stg_demand_forecasting", CLEAN, marts.stg_demand)
    stg_i = wh.publish("stg_inventory_monitoring", INVENTORY, marts.stg_inventory)
    stg_p = wh.publish("stg_pricing_optimization", PRICING, marts.stg_pricing)
    store_mart(wh, marts.weekly_sales(stg_d), WEEKLY)
    store_mart(wh, marts.monthly_sales(stg_d), MONTHLY)
    store_mart(wh, marts.product_store_overview(stg_d, stg_i, stg_p), OVERVIEW)
    wh.write(features.demand_features(stg_d), FEATURES)
    rows = quality.data_tests(read_marts(wh)).collect()
    failed = any(r["failures"] for r in rows)
    if failed:
        log.warning("data tests failed: %s", [(r["test_name"], r["failures"]) for r in rows if r["failures"]])
    return MartRun(spark.createDataFrame(rows, "test_name string, failures bigint"), failed)


def read_marts(wh: Warehouse) -> dict[str, DataFrame]:
    return {m: read_mart(wh, m) for m in (WEEKLY, MONTHLY, OVERVIEW)} | {FEATURES: wh.read(FEATURES)}


PERIODS = {WEEKLY: "sales_week", MONTHLY: "sales_month", FEATURES: "date"}


def store_failing_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Store the rows of each mart that fail a declared test, and the values that the accepted-values test rejects.

    Each mart's rows go to failing_<mart> with all their columns. Returns one row for each of them:
    mart, product_id, store_id, period and failed_tests.
    """
    found = None
    for mart, df in read_marts(wh).items():
        failing = quality.failing_rows(mart, df)
        wh.write(failing, f"failing_{mart}")
        period = F.col(PERIODS[mart]).cast("string") if mart in PERIODS else F.lit(None).cast("string")
        rows = wh.read(f"failing_{mart}", schema=failing.schema).select(F.lit(mart).alias("mart"), *KEY, period.alias("period"), "failed_tests")
        found = rows if found is None else found.unionByName(rows)
    wh.write(quality.unexpected_values(wh.read(FEATURES)), "unexpected_values")
    return found


def run_features(spark: SparkSession, source_dir: str, wh: Warehouse, fmt: str = "parquet") -> int:
    """Store the feature table alone, from raw demand and pricing; returns rows written."""
    demand, pricing = (ingested(spark, source_dir, t, fmt) for t in (DEMAND, PRICING))
    return wh.write(features.demand_features(cleaning.enrich_with_pricing(demand, pricing)), FEATURES)


def run_encode(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Store the feature table with its four label columns one-hot encoded, and the vocabulary."""
    feats = wh.read(FEATURES)
    wh.write(features.one_hot_vocabulary(feats), VOCABULARY)
    wh.write(features.one_hot_encode(feats), ENCODED)
    return wh.read(ENCODED)


def read_features_checked(wh: Warehouse) -> DataFrame:
    """The stored feature table, failing clearly if it lacks the split's columns."""
    feats = wh.read(FEATURES)
    for needed in ("store_id", "date"):
        if needed not in feats.columns:
            raise ValueError(f"feature table has no {needed!r} column")
    return feats.select(*features.FEATURE_COLUMNS)


def run_split(spark: SparkSession, wh: Warehouse, fraction: float = split.DEFAULT_FRACTION) -> DataFrame:
    """Split the stored feature table by date, store and export both sides, and check them.

    Returns the two-row summary; logs the ten train columns with most NULLs
    and warns (without failing) when a date falls on both sides.
    """
    feats = read_features_checked(wh)
    train, test, cutoff = split.time_split(feats, fraction)
    wh.write(train, TRAIN)
    wh.write(test, TEST)
    train, test = wh.read(TRAIN, features.FEATURE_COLUMNS), wh.read(TEST, features.FEATURE_COLUMNS)
    # Rows of one date may be many, so products share them out among the files.
    wh.export_csv(train, TRAIN, ["date", "product_id", "store_id"])
    wh.export_csv(test, TEST, ["date", "product_id", "store_id"])
    log.info("train columns with most NULLs: %s",
             [(r["column_name"], r["nulls"]) for r in split.top_null_columns(train).collect()])
    overlap = split.dates_on_both_sides(train, test)
    if overlap:
        log.warning("%d dates fall on both sides of the split", overlap)
    return split.split_summary(train, test, cutoff)


def read_split(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Train and test as stored by run_split; fails if either is absent."""
    for side in (TRAIN, TEST):
        if not wh.exists(side):
            raise FileNotFoundError(f"no stored {side} split under {wh.root}; run the split job first")
    return wh.read(TRAIN, features.FEATURE_COLUMNS), wh.read(TEST, features.FEATURE_COLUMNS)


@dataclass
class TrainingRun:
    metrics: DataFrame
    importance: DataFrame
    model_path: str


def run_training(spark: SparkSession, wh: Warehouse, settings: model.ModelSettings | None = None) -> TrainingRun:
    """Fit on train, save the model, score test, and report metrics and the split-count ranking."""
    train, test = read_split(wh)
    fitted = model.train_demand_model(train, settings)
    path = model.save_model(fitted, wh.new_version(MODEL))
    wh.complete(path)
    scored = model.predict_demand(fitted, test.where(F.col(features.LABEL).isNotNull()))
    rows = metrics.forecast_error_metrics(scored).select("metric", "value").collect()
    return TrainingRun(
        spark.createDataFrame(rows, "metric string, value double"),
        model.feature_importance(spark, fitted),
        path,
    )


@dataclass
class TuningRun:
    settings: DataFrame
    model_path: str


def run_tuning(spark: SparkSession, wh: Warehouse, candidates=model.CANDIDATES, fraction: float = split.DEFAULT_FRACTION) -> TuningRun:
    """Choose the model's settings on the last dates of train, refit them on all of train and save that model.

    The test side stays unread, and the model of run_training as it is. Equal errors go to fewer
    trees, then to fewer leaves, then to the lower rate.
    """
    train, _ = read_split(wh)
    fitting, validation, _ = split.time_split(train, fraction)
    rows = validation.where(F.col(features.LABEL).isNotNull()).count()
    if not rows:
        raise ValueError("no validation row has a label")
    errors = model.validation_errors(fitting, validation, candidates)
    best = min(errors, key=lambda e: (e[3], e[0], e[2], e[1]))
    settings = model.Candidate(best[1], best[2], (best[0],)).settings(best[0])
    path = model.save_model(model.train_demand_model(train, settings), wh.new_version(TUNED_MODEL))
    wh.complete(path)
    table = [(n, rate, leaves, rows, rmse, (n, rate, leaves, rmse) == best) for n, rate, leaves, rmse in errors]
    schema = "trees int, learning_rate double, leaves int, validation_rows bigint, rmse double, chosen boolean"
    return TuningRun(_report(spark, table, schema), path)


def run_label_encoding(spark: SparkSession, wh: Warehouse, smoothing: float = 10.0) -> DataFrame:
    """Store train and test with label values replaced by their mean sales in train; the encodings."""
    train, test = read_split(wh)
    wh.write(features.sales_by_label(train, smoothing), LABEL_SALES)
    encodings = wh.read(LABEL_SALES)
    mean = train.agg(F.avg(features.LABEL)).first()[0]
    wh.write(features.encode_by_sales(train, encodings, mean), TRAIN_BY_SALES)
    wh.write(features.encode_by_sales(test, encodings, mean), TEST_BY_SALES)
    return encodings


def score_demand(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Score every stored test row with the saved model."""
    fitted = model.load_model(spark, wh.path(MODEL))
    _, test = read_split(wh)
    return model.predict_demand(fitted, test, ["product_id", "store_id", "date", "sales_quantity"])
