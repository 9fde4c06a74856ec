"""Physical plans: filters reach the scan, no Python in the hot path, no Cartesian products."""

import re

from shelfwise.operators import cleaning, marts
from shelfwise.plans import jobs
from shelfwise.sources.raw import DEMAND, INVENTORY, PRICING


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_on_the_jvm(spark, data_root):
    source = f"{data_root}/sf0.001"
    clean = cleaning.enrich_with_pricing(jobs.ingested(spark, source, DEMAND), jobs.ingested(spark, source, PRICING))
    for df in (
        marts.weekly_sales(clean),
        marts.monthly_sales(clean),
        marts.product_store_overview(clean, jobs.ingested(spark, source, INVENTORY), jobs.ingested(spark, source, PRICING)),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_marts_combine_before_the_shuffle(spark, data_root):
    source = f"{data_root}/sf0.001"
    demand, pricing = jobs.ingested(spark, source, DEMAND), jobs.ingested(spark, source, PRICING)
    clean = cleaning.enrich_with_pricing(demand, pricing)
    for df in (marts.weekly_sales(clean), marts.monthly_sales(clean), marts.demand_summary_from_sources(demand, pricing)):
        text = plan_text(df)
        assert "partial_sum" in text and "partial_count" in text


def test_weekly_mart_needs_no_pricing_join(spark, data_root):
    source = f"{data_root}/sf0.001"
    clean = cleaning.enrich_with_pricing(jobs.ingested(spark, source, DEMAND), jobs.ingested(spark, source, PRICING), hot_share=None)
    text = plan_text(marts.weekly_sales(clean))
    assert "Join" not in text and "pricing_optimization" not in text


def test_overview_aggregates_pricing_once(spark, data_root):
    source = f"{data_root}/sf0.001"
    text = plan_text(marts.overview_from_sources(*[jobs.ingested(spark, source, t) for t in (DEMAND, INVENTORY, PRICING)]))
    assert text.count("FileScan") == 3
