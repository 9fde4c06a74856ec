"""Model features: price position, discount, promotion flag, revenue, interactions, encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import exact_difference, exact_product, exact_ratio, exact_sum, rounded, sum_value
from shelfwise.functions.schema import columns_of_kind
from shelfwise.operators.marts import stg_demand
from shelfwise.operators.ranking import positions_within

FEATURE_COLUMNS = (
    "product_id", "store_id", "date", "sales_quantity", "price", "promotions",
    "seasonality_factors", "external_factors", "demand_trend", "customer_segments",
    "price_opt", "competitor_prices", "elasticity_index", "has_pricing_data",
    "price_vs_competitor_pct", "discount_pct", "promo_flag", "revenue", "promo_x_elasticity",
)
LABEL_COLUMNS = ("seasonality_factors", "external_factors", "demand_trend", "customer_segments")
LABEL = "sales_quantity"
# Columns that are never model inputs: the label, identifiers, the date, and
# revenue, which is computed from the label.
NON_FEATURES = ("sales_quantity", "date", "product_id", "store_id", "revenue")


def _relative_difference(a: str, b: str, base: str):
    """(a - b) / base to 4 places; numbers too large for decimals are divided as doubles."""
    exact = rounded(exact_ratio(exact_difference(a, b), base), 4)
    return F.coalesce(exact, F.round(F.try_divide(F.col(a) - F.col(b), F.col(base)), 4))


def demand_features(clean: DataFrame) -> DataFrame:
    """Each clean demand row with its derived features; one output row per input row.

    price_vs_competitor_pct and discount_pct are fractions rounded to 4 places
    (NULL on a NULL input or a zero divisor), revenue is quantity × price
    rounded to 2 places, promo_flag is 0/1 with NULL as 0, and
    promo_x_elasticity is the elasticity on promoted rows and 0 otherwise.
    Arithmetic is exact decimal, rounded half away from zero, and in doubles
    where a number is too large for that.
    """
    s = stg_demand(clean)
    promoted = F.coalesce(F.col("promotions"), F.lit(False))
    return s.select(
        "product_id", "store_id", "date", "sales_quantity", "price", "promotions",
        *LABEL_COLUMNS,
        "price_opt", "competitor_prices", "elasticity_index", "has_pricing_data",
        _relative_difference("price", "competitor_prices", "competitor_prices").alias("price_vs_competitor_pct"),
        _relative_difference("price", "price_opt", "price").alias("discount_pct"),
        F.when(promoted, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("promo_flag"),
        F.coalesce(rounded(exact_product("sales_quantity", "price"), 2), F.round(F.col("sales_quantity") * F.col("price"), 2)).alias("revenue"),
        F.when(promoted & F.col("elasticity_index").isNotNull(), F.col("elasticity_index"))
        .otherwise(F.lit(0.0))
        .alias("promo_x_elasticity"),
    )


def label_values(df: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """(source_column, value) for every non-NULL value of the label columns, one row per input cell."""
    long = df.select(*columns).unpivot([], list(columns), "source_column", "value")
    return long.where(F.col("value").isNotNull())


def one_hot_vocabulary(features: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Every indicator column the one-hot encoding creates, in order, with case clashes flagged.

    Values are compared byte for byte; position ranks them within their column
    in ascending binary order. The distinct pass combines map-side, so the
    windows only see the vocabulary, never the fact rows.
    """
    vocab = positions_within(label_values(features, columns).distinct(), "source_column", "value")
    named = vocab.withColumn("indicator_name", F.concat(F.col("source_column"), F.lit("_"), F.col("value")))
    same_name = Window.partitionBy(F.lower(F.col("indicator_name")))
    return named.select(
        "source_column",
        "value",
        "indicator_name",
        "position",
        (F.count(F.lit(1)).over(same_name) > F.lit(1)).alias("clashes"),
    )


def one_hot_encode(features: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Replace the label columns by `indicators`: the indicators that are 1, all others being 0.

    Each row gets the names of its indicators as one_hot_vocabulary lists them, at most one for each
    label column, in the order of the columns; a NULL has none.
    """
    kept = [c for c in features.columns if c not in columns]
    names = [F.concat(F.lit(f"{c}_"), F.col(c)) for c in columns]
    return features.select(*kept, F.array_compact(F.array(*names)).alias("indicators"))


def select_features(features: DataFrame) -> list[tuple[str, str]]:
    """The model inputs as (feature, kind): text columns are categorical, the rest numeric."""
    if LABEL not in features.columns:
        raise ValueError(f"the feature table has no label column {LABEL!r}")
    text = set(columns_of_kind(features, "text"))
    return [
        (name, "categorical" if name in text else "numeric")
        for name in features.columns
        if name not in NON_FEATURES
    ]


def feature_list(spark: SparkSession, features: DataFrame) -> DataFrame:
    """select_features as a table: feature, kind, 1-based position."""
    rows = [(name, kind, i + 1) for i, (name, kind) in enumerate(select_features(features))]
    return spark.createDataFrame(rows, "feature string, kind string, position int")


def align_categories(train: DataFrame, test: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """How train and test values of each categorical feature map to train's vocabulary.

    index counts from 0 in ascending binary order over the distinct train
    values; a value never seen in train has a NULL index (treated as missing).
    """
    tagged = label_values(train.select(*columns), columns).withColumn("_side", F.lit("train")).unionByName(
        label_values(test.select(*columns), columns).withColumn("_side", F.lit("test"))
    )
    counts = (
        tagged.groupBy(F.col("source_column").alias("feature"), "value")
        .agg(
            F.count_if(F.col("_side") == "train").alias("train_rows"),
            F.count_if(F.col("_side") == "test").alias("test_rows"),
        )
    )
    in_train = F.col("train_rows") > F.lit(0)
    indexed = positions_within(counts.where(in_train), "feature", "value", "_pos")
    seen = indexed.select("feature", "value", (F.col("_pos") - F.lit(1)).cast("int").alias("index"), "train_rows", "test_rows")
    unseen = counts.where(~in_train).select("feature", "value", F.lit(None).cast("int").alias("index"), "train_rows", "test_rows")
    return seen.unionByName(unseen)


def sales_by_label(train: DataFrame, smoothing: float = 10.0, columns=LABEL_COLUMNS) -> DataFrame:
    """The mean sales of every label value in train, drawn towards the overall mean where rows are few.

    Returns (feature, value, train_rows, encoded) for each distinct value, NULL being one. train_rows
    counts rows with a label; encoded is as if `smoothing` more rows had sold the mean. It is NULL if
    no row has a label.
    """
    long = train.select(LABEL, *columns).unpivot([LABEL], list(columns), "feature", "value")
    sums = long.groupBy("feature", "value").agg(F.count(LABEL).alias("train_rows"), exact_sum(LABEL).alias("_sum"))
    mean = train.agg(F.try_divide(sum_value(exact_sum(LABEL)), F.count(LABEL))).first()[0]
    total = F.coalesce(sum_value(F.col("_sum")), F.lit(0.0)) + F.lit(smoothing) * F.lit(mean).cast("double")
    encoded = F.coalesce(F.try_divide(total, F.col("train_rows") + F.lit(smoothing)), F.lit(mean).cast("double"))
    return sums.select("feature", "value", "train_rows", encoded.alias("encoded"))


def encode_by_sales(rows: DataFrame, encodings: DataFrame, mean: float | None, columns=LABEL_COLUMNS) -> DataFrame:
    """Replace each label column by the encoded number of its value; values that train lacks get the mean.

    Both tables should be stored ones: Spark can then split a value that many rows hold over several
    tasks, and sends the encodings to every task if they are small.
    """
    out = rows
    for column in columns:
        own = encodings.where(F.col("feature") == column).select(F.col("value").alias("_value"), F.col("encoded").alias(f"_{column}"))
        out = out.join(own, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    number = {c: F.coalesce(F.col(f"_{c}"), F.lit(mean).cast("double")).alias(c) for c in columns}
    return out.select(*[number.get(c, F.col(c)) for c in rows.columns])
