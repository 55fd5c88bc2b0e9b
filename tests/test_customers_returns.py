"""Customer and return analytics against their DuckDB statements."""

from __future__ import annotations

import pytest

from shopwright.plans import customers, returns

CASES = {
    "customer_rfm": (customers.run_customer_rfm, customers.CUSTOMER_RFM_SQL),
    "cohort_retention": (customers.run_cohort_retention, customers.COHORT_RETENTION_SQL),
    "repeat_purchase_rate": (customers.run_repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    "customer_lifetime_value": (customers.run_customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    "signup_conversion": (customers.run_signup_conversion, customers.SIGNUP_CONVERSION_SQL),
    "return_rate_by_category": (returns.run_return_rate_by_category, returns.RETURN_RATE_BY_CATEGORY_SQL),
    "return_reasons_monthly": (returns.run_return_reasons_monthly, returns.RETURN_REASONS_MONTHLY_SQL),
    "refund_reconciliation": (returns.run_refund_reconciliation, returns.REFUND_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, odd), duckdb_over(odd), sql)


def test_cohort_offset_zero_has_full_retention(spark, sf0001):
    rows = customers.run_cohort_retention(spark, sf0001).where("month_offset = 0").collect()
    assert rows and all(r.retention == 1.0 for r in rows)
