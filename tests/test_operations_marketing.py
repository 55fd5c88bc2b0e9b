"""Operations, marketing and engagement analytics against their DuckDB statements."""

from __future__ import annotations

import pytest

from shopwright.plans import engagement, marketing, operations

CASES = {
    "carrier_performance": (operations.run_carrier_performance, operations.CARRIER_PERFORMANCE_SQL),
    "latest_inventory_snapshot": (operations.run_latest_inventory_snapshot, operations.LATEST_INVENTORY_SNAPSHOT_SQL),
    "warehouse_stock_by_location": (
        operations.run_warehouse_stock_by_location,
        operations.WAREHOUSE_STOCK_BY_LOCATION_SQL,
    ),
    "stock_cover_days": (operations.run_stock_cover_days, operations.STOCK_COVER_DAYS_SQL),
    "campaign_performance": (marketing.run_campaign_performance, marketing.CAMPAIGN_PERFORMANCE_SQL),
    "click_to_order_attribution": (
        marketing.run_click_to_order_attribution,
        marketing.CLICK_TO_ORDER_ATTRIBUTION_SQL,
    ),
    "platform_click_conversion": (marketing.run_platform_click_conversion, marketing.PLATFORM_CLICK_CONVERSION_SQL),
    "campaign_uplift": (marketing.run_campaign_uplift, marketing.CAMPAIGN_UPLIFT_SQL),
    "cart_funnel_by_device": (engagement.run_cart_funnel_by_device, engagement.CART_FUNNEL_BY_DEVICE_SQL),
    "cart_abandonment": (engagement.run_cart_abandonment, engagement.CART_ABANDONMENT_SQL),
    "session_duration_stats": (engagement.run_session_duration_stats, engagement.SESSION_DURATION_STATS_SQL),
    "sessionize_cart_activity": (engagement.run_sessionize_cart_activity, engagement.SESSIONIZE_CART_ACTIVITY_SQL),
    "product_rating_summary": (engagement.run_product_rating_summary, engagement.PRODUCT_RATING_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, sf001), duckdb_over(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, compare, duckdb_over, name):
    job, sql = CASES[name]
    compare(job(spark, odd), duckdb_over(odd), sql)


def test_session_gap_of_exactly_thirty_minutes_stays(spark):
    import datetime as dt

    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [
        (1, 7, 1, "add", base, 20240101),
        (2, 7, 1, "Add ", base + dt.timedelta(seconds=1800), 20240101),
        (3, 7, 1, "checkout", base + dt.timedelta(seconds=3601), 20240101),
        (4, None, 1, "add", base, 20240101),
    ]
    df = spark.createDataFrame(
        rows, "activity_id long, customer_id long, product_id long, activity_type string, activity_time timestamp, date_key int"
    )
    got = sorted((r.session_no, r.actions, r.adds, r.checkouts) for r in engagement.sessionize_cart_activity(df).collect())
    assert got == [(1, 2, 2, 0), (2, 1, 0, 1)]


def test_sessions_stitch_across_hour_buckets(spark):
    import datetime as dt

    base = dt.datetime(2024, 3, 1, 9, 50, 0)
    offsets = [0, 1200, 2400, 3600, 4800, 6000, 6000 + 1801, 6000 + 1801 + 1800]
    rows = [(i, 5, 1, "add", base + dt.timedelta(seconds=o), 20240301) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(
        rows, "activity_id long, customer_id long, product_id long, activity_type string, activity_time timestamp, date_key int"
    )
    got = sorted((r.session_no, r.actions, r.session_start, r.session_end) for r in engagement.sessionize_cart_activity(df).collect())
    assert [(g[0], g[1]) for g in got] == [(1, 6), (2, 2)]
    assert got[0][2] == base and got[0][3] == base + dt.timedelta(seconds=6000)
