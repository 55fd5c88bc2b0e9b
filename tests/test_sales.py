"""Sales analytics against their DuckDB statements."""

from __future__ import annotations

import pytest

from shopwright.plans import sales

CASES = {
    "daily_net_sales": (sales.run_daily_net_sales, sales.DAILY_NET_SALES_SQL),
    "top_products_monthly": (sales.run_top_products_monthly, sales.TOP_PRODUCTS_MONTHLY_SQL),
    "category_yoy_growth": (sales.run_category_yoy_growth, sales.CATEGORY_YOY_GROWTH_SQL),
    "order_value_histogram": (sales.run_order_value_histogram, sales.ORDER_VALUE_HISTOGRAM_SQL),
    "discount_band_sales": (sales.run_discount_band_sales, sales.DISCOUNT_BAND_SALES_SQL),
    "basket_pairs": (sales.run_basket_pairs, sales.BASKET_PAIRS_SQL),
    "monthly_kpis": (sales.run_monthly_kpis, sales.MONTHLY_KPIS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, odd), duckdb_over(odd), sql)


def test_daily_net_sales_covers_every_calendar_day(spark, sf0001):
    df = sales.run_daily_net_sales(spark, sf0001)
    assert df.count() == 1096


def test_top_k_keeps_ties(spark):
    from shopwright.operators.ranking import top_k_with_ties

    rows = [("m", i, float(v)) for i, v in enumerate([10, 9, 9, 8, 7, 7, 7, 1])]
    df = spark.createDataFrame(rows, "g string, p long, v double")
    got = sorted((r.p, r.rank) for r in top_k_with_ties(df, ["g"], "v", 4, tie_break_buckets=3).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 4)]
    got5 = sorted(r.p for r in top_k_with_ties(df, ["g"], "v", 5, tie_break_buckets=3).collect())
    assert got5 == [0, 1, 2, 3, 4, 5, 6]
