"""A tiny set of raw retail deliveries with known answers, written as CSV files.

The rows are made up for the tests: they hold the dirty cases the ingest and
mart jobs must handle (bad dates and numbers, lower-case flags, missing
tokens, a repeated row, a negative quantity, a zero price, unmatched pairs,
year-end weeks).
"""

from __future__ import annotations

import os

DEMAND_CSV = """Product ID,Date,Store ID,Sales Quantity,Price,Promotions,Seasonality Factors,External Factors,Demand Trend,Customer Segments,Received At
1,2024-01-01,10,10,20.00,Yes,Festival,Weather,Increasing,Regular,2024-01-02 00:00:00
1,2024-01-01,10,5,22.00,Yes,None,,Increasing,Budget,2024-01-02 01:00:00
1,2024-01-08,10,3,21.00,No,Holiday,None,Stable,Regular,2024-01-09 00:00:00
1,2024-12-30,20,4,10.00,yes,Holiday,Weather,Stable,Premium,2024-12-31 00:00:00
2,2025-01-01,10,0,0.00,No,None,Weather,Stable,Budget,2025-01-02 00:00:00
2,2025-01-02,10,-2,8.00,No,Festival,Weather,Decreasing,Budget,2025-01-03 00:00:00
3,not-a-date,10,7,abc,Yes,Holiday,Weather,Stable,Regular,2025-01-03 01:00:00
4,2024-06-03,10,6,5.00,No,Holiday,Weather,,Regular,2024-06-04 00:00:00
4,2024-06-03,10,6,5.00,No,Holiday,Weather,,Regular,2024-06-04 00:00:00
5,2024-03-04,10,2,50.00,Yes,Festival,Weather,Stable,Premium,2024-03-05 00:00:00
"""

INVENTORY_CSV = """Product ID,Store ID,Stock Levels,Supplier Lead Time (days),Stockout Frequency,Reorder Point,Expiry Date,Warehouse Capacity,Order Fulfillment Time (days)
1,10,100,5,1,40,2024-06-01,1000,2
1,10,151,8,2,45,2024-07-01,1200,3
2,10,,4,0,10,2024-02-30,500,1
9,10,30,2,0,5,2024-12-30,300,1
"""

PRICING_CSV = """Product ID,Store ID,Price,Competitor Prices,Discounts,Sales Volume,Customer Reviews,Return Rate (%),Storage Cost,Elasticity Index
1,10,18.00,24.00,5,100,4,1.5,2.0,1.0
1,10,20.00,26.00,15,120,5,2.5,2.0,2.0
2,10,9.00,0,0,10,3,0.5,1.0,0.8
5,10,,40.00,10,30,2,1.0,1.0,1.2
9,10,7.00,7.50,0,5,1,0.0,1.0,0.5
"""


def write_fixture(folder: str) -> str:
    """Write the three tables as CSV folders under folder; returns folder."""
    for name, text in (
        ("demand_forecasting", DEMAND_CSV),
        ("inventory_monitoring", INVENTORY_CSV),
        ("pricing_optimization", PRICING_CSV),
    ):
        os.makedirs(f"{folder}/{name}", exist_ok=True)
        with open(f"{folder}/{name}/part-0.csv", "w") as fh:
            fh.write(text)
    return folder
