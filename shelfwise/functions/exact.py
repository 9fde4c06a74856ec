"""Exact decimal sums and means, rounded half away from zero.

Floating-point sums depend on the order in which partitions are combined, so
the same group could round differently from one run to the next. Each value
is therefore summed as a decimal with eight places (measures are delivered
with far fewer), means are divided at eighteen places, and only the rounded
result is turned back into a double. Decimal sums also combine map-side, so
partial aggregation still applies.

Values too large for the decimals are summed as doubles beside them. A sum is
therefore a struct of both parts, `exact` and `rough`; `rough` is NULL unless
such values occur.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SUM_TYPE = "decimal(28,8)"
# Factors of a product or ratio: eight places, magnitude below 1e12, so a
# product keeps thirteen places and a ratio seventeen. Larger values are
# multiplied or divided as doubles.
FACTOR_TYPE = "decimal(20,8)"
PRODUCT_TYPE = "decimal(38,13)"
RATIO_TYPE = "decimal(38,17)"
DIFFERENCE_TYPE = "decimal(38,8)"
MEAN_TYPE = "decimal(38,18)"
# Larger values are summed as doubles: a hundred billion smaller ones still fit the decimal sum.
SUM_LIMIT = 1e19
PRODUCT_LIMIT = 1e14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(value: Column, kind: str, limit: float, rough: Column) -> Column:
    large = F.abs(rough) >= F.lit(limit)
    return F.struct(F.sum(F.when(~large, value.try_cast(kind))).alias("exact"), F.sum(F.when(large, rough)).alias("rough"))


def exact_sum(c: Column | str) -> Column:
    """Sum of the non-NULL values; both parts are NULL if there are none."""
    return _sum(_col(c), SUM_TYPE, SUM_LIMIT, _col(c))


def sum_again(c: str, over: Window | None = None) -> Column:
    """The sum of sums, over a window if one is given."""
    parts = [F.sum(f"{c}.{part}") for part in ("exact", "rough")]
    exact, rough = (part if over is None else part.over(over) for part in parts)
    return F.struct(exact.alias("exact"), rough.alias("rough"))


def sum_value(total: Column, places: int | None = None) -> Column:
    """A sum as a double, rounded half away from zero if places are given."""
    exact, rough = total["exact"], total["rough"]
    both = F.coalesce(exact.cast("double"), F.lit(0.0)) + rough
    return F.coalesce(both, exact.cast("double")) if places is None else F.coalesce(F.round(both, places), rounded(exact, places))


def exact_product(a: Column | str, b: Column | str) -> Column:
    """a × b as a decimal, exact for factors below 1e12; NULL if either is NULL."""
    a, b = _col(a), _col(b)
    return F.coalesce((a.try_cast(FACTOR_TYPE) * b.try_cast(FACTOR_TYPE)).cast(PRODUCT_TYPE), (a * b).try_cast(PRODUCT_TYPE))


def exact_ratio(numerator: Column, denominator: Column | str) -> Column:
    """numerator / denominator as a decimal, exact below 1e12; NULL if either is NULL or the denominator is 0."""
    denominator = _col(denominator)
    exact = F.try_divide(numerator.try_cast(FACTOR_TYPE), denominator.try_cast(FACTOR_TYPE))
    rough = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.coalesce(exact.try_cast(RATIO_TYPE), rough.try_cast(RATIO_TYPE))


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """a − b as a decimal, exact below 1e12."""
    a, b = _col(a), _col(b)
    return F.coalesce((a.try_cast(FACTOR_TYPE) - b.try_cast(FACTOR_TYPE)).cast(DIFFERENCE_TYPE), (a - b).try_cast(DIFFERENCE_TYPE))


def exact_product_sum(a: Column | str, b: Column | str) -> Column:
    """Sum of a × b over rows where both are non-NULL; both parts are NULL if there are none."""
    return _sum(exact_product(a, b), PRODUCT_TYPE, PRODUCT_LIMIT, _col(a) * _col(b))


def rounded(decimal_value: Column, places: int) -> Column:
    """Round a decimal half away from zero, then return it as a double."""
    return F.round(decimal_value, places).cast("double")


def rounded_value(c: Column | str, places: int) -> Column:
    """A double rounded half away from zero after its eighth place, like a sum of one value."""
    return F.coalesce(rounded(_col(c).try_cast(SUM_TYPE), places), F.round(_col(c), places))


def mean_of(total: Column, count: Column, places: int | None = None) -> Column:
    """Mean from a sum and a count of values, optionally rounded; NULL when count is 0."""
    rough = F.try_divide(F.when(total["rough"].isNotNull(), sum_value(total)), count)
    # Eighteen places leave twenty digits before them.
    exact = F.try_divide(total["exact"].try_cast(MEAN_TYPE), count)
    wide = F.try_divide(total["exact"].cast("double"), count)
    if places is not None:
        rough, exact, wide = F.round(rough, places), rounded(exact, places), F.round(wide, places)
    return F.coalesce(rough, exact.cast("double"), wide)


def exact_mean(c: Column | str, places: int | None = None) -> Column:
    """Mean of the non-NULL values, computed exactly; NULL if there are none."""
    return mean_of(exact_sum(c), F.count(_col(c)), places)
