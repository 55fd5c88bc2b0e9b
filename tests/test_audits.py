"""Warehouse audits and raw validation reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from shopwright.plans import audits

CASES = {
    "audit_primary_keys": (audits.run_audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL),
    "audit_foreign_keys": (audits.run_audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    "audit_columns": (audits.run_audit_columns, audits.AUDIT_COLUMNS_SQL),
    "raw_column_profile": (audits.run_raw_column_profile, audits.RAW_COLUMN_PROFILE_SQL),
    "duplicate_report": (audits.run_duplicate_report, audits.DUPLICATE_REPORT_SQL),
    "quarantine_bad_dates": (audits.run_quarantine_bad_dates, audits.QUARANTINE_BAD_DATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, odd), duckdb_over(odd), sql)


def test_primary_key_audit_reports_planted_violations(spark):
    tables = {
        "dim_warehouse": spark.createDataFrame(
            [(1, "WH-1"), (1, "WH-2"), (None, "WH-3"), (2, None)], "warehouse_id int, warehouse_location string"
        )
    }
    row = audits.audit_primary_keys(tables).collect()[0]
    assert (row.null_keys, row.duplicate_keys) == (1, 1)
    cols = {r.column: (r.too_long, r.nulls) for r in audits.audit_columns(tables).collect()}
    assert cols == {"warehouse_location": (0, 1)}


def test_quarantine_writes_rows_and_leaves_raw_unchanged(spark, scratch_dir):
    raw = {
        "campaigns": spark.createDataFrame(
            [(1, 5, "TBD", "2024-01-08", 10), (2, 5, "2024-02-30", None, 5), (3, 5, "2024-01-01", "", 5)],
            "campaign_id long, product_id long, campaign_start_date string, campaign_end_date string, discount_percent long",
        )
    }
    out = f"{scratch_dir}/q"
    got = {(r.table, r.column): r.bad_rows for r in audits.quarantine_bad_dates(raw, out).collect()}
    assert got == {("campaigns", "campaign_start_date"): 2, ("campaigns", "campaign_end_date"): 1}
    assert spark.read.parquet(out).count() == 3
    assert raw["campaigns"].count() == 3


def test_foreign_key_audit_looks_up_each_value_once(spark):
    tables = {
        "fact_inventory": spark.createDataFrame([(1, 7)] * 5 + [(2, 7), (None, 7)], "warehouse_id int, product_id long"),
        "dim_warehouse": spark.createDataFrame([(2, "WH-2")], "warehouse_id int, warehouse_location string"),
    }
    report = audits.audit_foreign_keys(tables)
    assert [tuple(r) for r in report.collect()] == [("fact_inventory", "warehouse_id", 5)]
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined = next(i for i, line in enumerate(plan) if "LeftAnti" in line)
    assert "Aggregate" in plan[joined + 1]
