"""What each product and store sold before: lag features, price elasticity and monthly forecasts.

Rows are first reduced per pair and date, per pair, or per product and promotion, which Spark does
map-side. What is left for one key is bounded by the number of calendar days, however many rows a
hot pair has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import KEY
from shelfwise.functions.exact import exact_mean, exact_sum, mean_of, sum_again, sum_value


def demand_lag_features(demand: DataFrame) -> DataFrame:
    """Units per product, store and date, with figures from the same pair's earlier dates only.

    Rows without product, store or date are left out. Sums over the 7 and 28 days before a date are 0
    where nothing sold; the mean and the last units are NULL where nothing is known.
    """
    known = demand.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & F.col("date").isNotNull())
    days = known.groupBy(*KEY, "date").agg(exact_sum("sales_quantity").alias("_units")).withColumn("_day", F.unix_date("date"))
    by_day = Window.partitionBy(*KEY).orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)

    def sold_within(number: int):
        return F.coalesce(sum_value(sum_again("_units", by_day.rangeBetween(-number, -1))), F.lit(0.0))

    return days.select(
        *KEY,
        "date",
        sum_value(F.col("_units")).alias("units"),
        F.count(F.lit(1)).over(earlier).alias("earlier_dates"),
        (F.col("_day") - F.lag("_day").over(by_day)).alias("days_since_last"),
        sum_value(F.lag("_units").over(by_day)).alias("last_units"),
        sold_within(7).alias("units_7d"),
        sold_within(28).alias("units_28d"),
        mean_of(sum_again("_units", earlier), F.count(sum_value(F.col("_units"))).over(earlier)).alias("mean_units"),
    )


def estimate_elasticity(demand: DataFrame, pricing: DataFrame) -> DataFrame:
    """Price elasticity of each product from its own sales, beside the mean that pricing lists for it.

    The slope of log units over log price, with the sign turned. Both are centred per product and
    promotion flag, so that a promotion doesn't pass for a price effect. It is NULL for products that
    never changed their price under the same flag.
    """
    sold = demand.where("product_id is not null and promotions is not null and price > 0 and sales_quantity > 0")
    x, y = F.ln("price"), F.ln("sales_quantity")
    flags = sold.groupBy("product_id", "promotions").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("xy"),
        F.var_pop(x).alias("xx"),
        (F.min("price") < F.max("price")).alias("varied"),
    )
    slope = F.try_divide(F.sum(F.when(F.col("varied"), F.col("xy") * F.col("n"))), F.sum(F.when(F.col("varied"), F.col("xx") * F.col("n"))))
    products = flags.groupBy("product_id").agg(F.sum("n").alias("observations"), (F.round(-slope, 4) + F.lit(0.0)).alias("elasticity"))
    listed = pricing.groupBy("product_id").agg(exact_mean("elasticity_index", 4).alias("listed_elasticity"))
    return products.join(listed, "product_id", "left")


def _month_after(day: dt.date, months: int) -> dt.date:
    """The first day of the month that is `months` after day's month."""
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1)


def forecast_demand(demand: DataFrame, origin: dt.date = dt.date(2024, 10, 1), months: int = 3) -> DataFrame:
    """Expected units per month of each pair seen before `origin`, beside what then sold.

    `origin` is the first day of a month. A pair's forecast follows from its mean monthly units over
    the year before. How far to trust that mean is learnt from the last `months` months before
    `origin`, by a line through what the year before them foretold and what sold in them. Rows
    from `origin` on, or without a date, only count as actual units.
    """
    tested = _month_after(origin, -months)

    def sold(start: dt.date, end: dt.date):
        within = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
        return F.coalesce(sum_value(exact_sum(F.when(within, F.col("sales_quantity")))), F.lit(0.0))

    known = demand.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & F.col("date").isNotNull())
    starts = [_month_after(origin, m) for m in range(months)]
    pairs = known.groupBy(*KEY).agg(
        F.min("date").alias("first_date"),
        (sold(_month_after(tested, -12), tested) / 12).alias("mean_then"),
        (sold(tested, origin) / months).alias("sold_then"),
        (sold(_month_after(origin, -12), origin) / 12).alias("mean_now"),
        F.array(*[F.struct(F.lit(f"{s:%Y-%m}").alias("sales_month"), sold(s, _month_after(s, 1)).alias("actual_units")) for s in starts]).alias("actual"),
    )
    line = pairs.where(F.col("first_date") < F.lit(tested)).agg(
        F.regr_slope("sold_then", "mean_then").alias("slope"), F.regr_intercept("sold_then", "mean_then").alias("base")
    ).first()
    slope, base = (1.0, 0.0) if line.slope is None else (line.slope, line.base)
    forecast = F.greatest(F.lit(base) + F.lit(slope) * F.col("mean_now"), F.lit(0.0))
    return (
        pairs.where(F.col("first_date") < F.lit(origin))
        .select(*KEY, forecast.alias("forecast_units"), F.inline("actual"))
        .select(*KEY, "sales_month", "forecast_units", "actual_units")
    )
