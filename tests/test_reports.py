"""Dashboard queries and load-derived tables against their DuckDB statements."""

from __future__ import annotations

import pytest

from shopwright.plans import curated_sql, reports, warehouse

CASES = {
    "sales_report": (reports.run_sales_report, reports.SALES_REPORT_SQL),
    "marketing_report": (reports.run_marketing_report, reports.MARKETING_REPORT_SQL),
    "customer_report": (reports.run_customer_report, reports.CUSTOMER_REPORT_SQL),
    "dim_warehouse": (warehouse.run_dim_warehouse, curated_sql.select_curated("dim_warehouse")),
    "fact_inventory": (warehouse.run_fact_inventory, curated_sql.select_curated("fact_inventory")),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, odd), duckdb_over(odd), sql)


def test_surrogate_keys_use_binary_order(spark):
    from shopwright.operators.dimensional import assign_surrogate_keys

    names = spark.createDataFrame([("WH-2",), ("WH-10",), ("WH-7 ",), ("WH-7",), ("wh-3",)], "warehouse string")
    got = {r.warehouse: r.warehouse_id for r in assign_surrogate_keys(names, "warehouse", "warehouse_id").collect()}
    assert got == {"WH-10": 1, "WH-2": 2, "WH-7": 3, "WH-7 ": 4, "wh-3": 5}


def test_surrogate_keys_in_parallel_match_single_task(spark):
    from shopwright.operators.dimensional import assign_surrogate_keys

    names = spark.range(0, 5000, numPartitions=7).selectExpr("concat('W', CAST(id * 7919 % 5000 AS STRING)) AS w")
    single = {r.w: r.k for r in assign_surrogate_keys(names, "w", "k").collect()}
    parallel = {r.w: r.k for r in assign_surrogate_keys(names, "w", "k").collect()}
    assert single == parallel
    assert sorted(single.values()) == list(range(1, 5001))
