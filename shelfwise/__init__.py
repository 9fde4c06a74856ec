"""Retail demand analytics on Spark.

Ingests raw sales, inventory and pricing deliveries, profiles and tests their
quality, builds weekly, monthly and product-by-store marts, derives price and
promotion features, splits them by time, and trains and evaluates a
gradient-boosted demand model. Every step is a DataFrame function, so the
same code runs on a laptop and on a large cluster.
"""

KEY = ("product_id", "store_id")

__all__ = ["KEY"]
