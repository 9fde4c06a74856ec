"""Reference SQL for the named queries, for DuckDB over the raw tables.

Each query's SQL is a file in sql/ named after the query. Queries that read
the raw tables directly stand alone; the others build on a shared prelude of
common table expressions (typed tables, pair pricing, clean rows, features,
marts and the split), which is prepended here. The raw tables must be
registered as views named demand_forecasting, inventory_monitoring and
pricing_optimization.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Queries whose SQL reads the raw tables without the prelude.
STANDALONE = {"parse_date_text", "parse_number_text", "map_yes_no", "duplicate_pairs", "pair_row_histogram", "run_ingest"}


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if name in STANDALONE:
        return body
    prelude = (SQL_DIR / "prelude.sql").read_text()
    if body.startswith(","):
        return prelude.rstrip() + body
    return prelude + body
