"""Raw readers, typed ingestion and table storage."""

from shelfwise.sources.ingest import ingest_demand, ingest_inventory, ingest_pricing
from shelfwise.sources.raw import DEMAND, INVENTORY, PRICING, RAW_TABLES, read_raw, read_raw_tables
from shelfwise.sources.warehouse import Warehouse, publish_view

__all__ = [
    "DEMAND",
    "INVENTORY",
    "PRICING",
    "RAW_TABLES",
    "Warehouse",
    "ingest_demand",
    "ingest_inventory",
    "ingest_pricing",
    "publish_view",
    "read_raw",
    "read_raw_tables",
]
