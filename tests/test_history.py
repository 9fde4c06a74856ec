"""Redeliveries, lag features and forecasts on small tables."""

import datetime as dt

from shelfwise.operators.history import forecast_demand
from shelfwise.plans import queries as q
from shelfwise.sources.ingest import settle_redeliveries
from shelfwise.sources.raw import DEMAND, raw_schema

DAY = dt.datetime(2024, 5, 1)


def delivered(spark, rows):
    """Rows of (product_id, date text, quantity text, days until delivery); the rest is equal and made up."""
    full = [(p, d, 1, units, "2.0", "Yes", None, "", "Up", "New", DAY + dt.timedelta(days=late)) for p, d, units, late in rows]
    return spark.createDataFrame(full, raw_schema(DEMAND))


def test_the_latest_delivery_counts(spark):
    raw = delivered(spark, [
        (1, "2024-04-01", "5", 0), (1, "2024-04-01", "7", 2), (1, "2024-04-01", "9", 1),
        (2, "2024-04-01", "5", 0), (2, "2024-04-01", "n/a", 1),
        (3, "2024-04-01", "5", 0), (3, "2024-04-01", "10", 0), (3, "2024-04-01", None, 0),
        (4, "2024-04-01", "1", 0), (4, " 2024-04-01", "1", 0),
        (None, None, None, 0), (None, None, None, 0),
    ])
    found = sorted((r.product_id or 0, r.sales_quantity, r.deliveries) for r in settle_redeliveries(raw).collect())
    assert found == [(0, None, 2), (1, 7.0, 3), (2, None, 2), (3, 10.0, 3), (4, 1.0, 1), (4, 1.0, 1)]
    twice = {(r[0], r[1], r[3], r[-1] // 2) for r in settle_redeliveries(raw.unionAll(raw)).collect()}
    assert twice == {(r[0], r[1], r[3], r[-1]) for r in settle_redeliveries(raw).collect()}
    assert settle_redeliveries(raw.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    rows = q.forecast_demand(spark, f"{data_root}/sf0.01").collect()
    demand = q.ingest_demand(spark, f"{data_root}/sf0.01")
    last = demand.where("date >= '2024-09-01' and date < '2024-10-01'").groupBy("product_id", "store_id").sum("sales_quantity").collect()
    repeated = {(r[0], r[1]): r[2] or 0.0 for r in last}
    ours = sum((r.forecast_units - r.actual_units) ** 2 for r in rows)
    naive = sum((repeated.get((r.product_id, r.store_id), 0.0) - r.actual_units) ** 2 for r in rows)
    assert len(rows) == len({r[:3] for r in rows}) and min(r.forecast_units for r in rows) >= 0
    assert ours < naive


def test_forecast_ignores_what_comes_later(spark, data_root):
    demand = q.ingest_demand(spark, f"{data_root}/sf0.001")
    earlier = demand.where("date < '2024-10-01'")
    whole, part = ({r[:3]: round(r.forecast_units, 9) for r in forecast_demand(d).collect()} for d in (demand, earlier))
    assert whole == part
    assert forecast_demand(demand.limit(0)).count() == 0
