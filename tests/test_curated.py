"""Curated datasets against their DuckDB statements, on the shared and odd tables."""

from __future__ import annotations

import pytest

from shopwright.plans import curated, curated_sql
from shopwright import model

NAMES = [n for n in model.CURATED_DATASETS]


@pytest.mark.parametrize("name", NAMES)
def test_curated_matches_sql(spark, sf001, compare, duckdb_over, name):
    df = curated.Curated(spark, sf001).dataset(name)
    compare(df, duckdb_over(sf001), curated_sql.select_curated(name), model.WAREHOUSE_TABLES[name].column_names)


@pytest.mark.parametrize("name", ["fact_order_items", "fact_orders", "fact_returns", "dim_customers", "fact_ad_clicks"])
def test_curated_matches_sql_on_odd_rows(spark, odd, compare, duckdb_over, name):
    df = curated.Curated(spark, odd).dataset(name)
    compare(df, duckdb_over(odd), curated_sql.select_curated(name))
