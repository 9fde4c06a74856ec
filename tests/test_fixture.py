"""Hand-checked answers on the small CSV fixture."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, features, marts
from shelfwise.plans import jobs
from shelfwise.sources.raw import DEMAND, INVENTORY, PRICING
from tests.fixture_data import write_fixture

D = dt.date


@pytest.fixture(scope="module")
def tables(spark, scratch):
    folder = write_fixture(f"{scratch}/fixture_csv")
    return {t: jobs.ingested(spark, folder, t, fmt="csv") for t in (DEMAND, INVENTORY, PRICING)}


@pytest.fixture(scope="module")
def clean(tables):
    return cleaning.enrich_with_pricing(tables[DEMAND], tables[PRICING]).cache()


def by_key(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_headers_are_normalised(tables):
    assert tables[INVENTORY].columns[3] == "supplier_lead_time_days"
    assert "return_rate_pct" in tables[PRICING].columns


def test_enrich_keeps_rows_and_flags(clean, tables):
    assert clean.count() == 10
    cov = cleaning.pricing_join_coverage(clean, tables[DEMAND], tables[PRICING]).first()
    assert (cov["rows"], cov["rows_without_pricing"], cov["products_without_pricing"]) == (10, 5, 2)
    row10 = clean.where("product_id = 5").first()
    assert row10["has_pricing_data"] is False and row10["elasticity_index"] == 1.2


def test_weekly_sales(clean):
    rows = by_key(marts.weekly_sales(clean).collect(), "product_id", "store_id", "sales_week")
    expected = {
        (1, 10, "2024-01"): (D(2024, 1, 1), 15, 21, 310, 2),
        (1, 10, "2024-02"): (D(2024, 1, 8), 3, 21, 63, 0),
        (1, 20, "2024-53"): (D(2024, 12, 30), 4, 10, 40, 0),
        (2, 10, "2025-00"): (D(2025, 1, 1), -2, 4, -16, 0),
        (3, 10, None): (None, 7, None, None, 1),
        (4, 10, "2024-23"): (D(2024, 6, 3), 12, 5, 60, 0),
        (5, 10, "2024-10"): (D(2024, 3, 4), 2, 50, 100, 1),
    }
    assert set(rows) == set(expected)
    for key, (start, units, price, revenue, promo) in expected.items():
        r = rows[key]
        assert (r["week_start_approx"], r["total_units"], r["avg_price"], r["total_revenue"], r["promo_days"]) == (
            start, units, price, revenue, promo), key


def test_monthly_dominant_trend(clean, spark):
    rows = by_key(marts.monthly_sales(clean).collect(), "product_id", "store_id", "sales_month")
    assert len(rows) == 6
    assert rows[(1, 10, "2024-01")]["dominant_demand_trend"] == "Increasing"
    assert rows[(1, 20, "2024-12")]["dominant_demand_trend"] == "Stable"
    assert rows[(5, 10, "2024-03")]["dominant_demand_trend"] == "Stable"
    # A tie between Decreasing and Stable goes to the smaller text.
    assert rows[(2, 10, "2025-01")]["dominant_demand_trend"] == "Decreasing"
    assert rows[(3, 10, None)]["dominant_demand_trend"] is None
    assert rows[(4, 10, "2024-06")]["dominant_demand_trend"] is None
    # One more June row with a real label still loses to the two NULL-label rows.
    extra = clean.where("product_id = 4").limit(1).withColumn("demand_trend", F.lit("Stable"))
    again = by_key(marts.monthly_sales(clean.unionByName(extra)).collect(), "product_id", "store_id", "sales_month")
    assert again[(4, 10, "2024-06")]["dominant_demand_trend"] is None


def test_overview(clean, tables):
    rows = by_key(marts.product_store_overview(clean, tables[INVENTORY], tables[PRICING]).collect(), "product_id", "store_id")
    assert len(rows) == 6 and (9, 10) not in rows
    r = rows[(1, 10)]
    assert [r[c] for c in marts.OVERVIEW_COLUMNS[2:]] == [
        18, 21, 373, 1.5, 2, 3, 3, 125.5, 6.5, 1.5, 42.5, 1100, 19, 25, 10, 1.5, True, True]
    assert rows[(2, 10)]["has_inventory_data"] is False
    assert rows[(5, 10)]["has_pricing_summary_data"] is False


def test_features(clean):
    feats = features.demand_features(clean).collect()
    got = {(r["product_id"], r["date"], r["sales_quantity"]): r for r in feats}
    cols = ("price_vs_competitor_pct", "discount_pct", "promo_flag", "revenue", "promo_x_elasticity")
    expected = {
        (1, D(2024, 1, 1), 10.0): (-0.2, 0.05, 1, 200, 1.5),
        (1, D(2024, 1, 1), 5.0): (-0.12, 0.1364, 1, 110, 1.5),
        (1, D(2024, 12, 30), 4.0): (None, None, 0, 40, 0),
        (2, D(2025, 1, 1), 0.0): (None, None, 0, 0, 0),
        (2, D(2025, 1, 2), -2.0): (None, -0.125, 0, -16, 0),
        (3, None, 7.0): (None, None, 1, None, 0),
        (5, D(2024, 3, 4), 2.0): (0.25, None, 1, 100, 1.2),
    }
    for key, values in expected.items():
        assert tuple(got[key][c] for c in cols) == values, key
    assert len(feats) == 10


def test_one_hot(clean):
    feats = features.demand_features(clean)
    vocab = features.one_hot_vocabulary(feats)
    assert vocab.count() == 11
    encoded = features.one_hot_encode(feats)
    assert encoded.count() == feats.count() and len(encoded.columns) == len(feats.columns) - 3
    names = {r["indicator_name"] for r in vocab.where("source_column = 'demand_trend'").collect()}
    rows = encoded.where(F.col("product_id") == 4).collect()
    assert len(rows) == 2 and all(not names & set(r["indicators"]) for r in rows)
