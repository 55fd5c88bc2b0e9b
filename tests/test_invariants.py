"""Invariants and plan properties of the curated tables and reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopwright import model
from shopwright.plans import curated, reports, timeline
from shopwright.plans.curated import Curated


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    raw_items = spark.read.parquet(f"{sf001}/order_items.parquet")
    raw_products = spark.read.parquet(f"{sf001}/products.parquet")
    a = reports.sales_report(curated.fact_order_items(raw_items), curated.dim_products(raw_products))
    shuffled_items = raw_items.repartition(13, F.rand(seed=1))
    shuffled_products = raw_products.repartition(5, F.rand(seed=2))
    b = reports.sales_report(curated.fact_order_items(shuffled_items), curated.dim_products(shuffled_products))
    assert _rows(a) == _rows(b)


def test_order_totals_equal_the_sum_of_their_lines(spark, sf001):
    c = Curated(spark, sf001)
    lines = c.fact_order_items.groupBy("order_id").agg(
        F.sum(F.col("net_amount").cast("decimal(38,2)")).cast("double").alias("lines_net")
    )
    mismatched = (
        c.fact_orders.join(lines, "order_id", "left")
        .where(F.coalesce(F.col("lines_net"), F.lit(0.0)) != F.col("net_amount"))
        .count()
    )
    assert mismatched == 0


@pytest.mark.parametrize("name", ["fact_web_sessions", "fact_cart_activity", "dim_customers", "dim_reviews"])
def test_date_keys_keep_the_row_count(spark, sf001, name):
    raw_name = {
        "fact_web_sessions": "web_sessions",
        "fact_cart_activity": "cart_activity",
        "dim_customers": "customers",
        "dim_reviews": "reviews",
    }[name]
    raw = spark.read.parquet(f"{sf001}/{raw_name}.parquet")
    expected = raw.where("customer_id IS NOT NULL").count() if name == "dim_customers" else raw.count()
    assert Curated(spark, sf001).dataset(name).count() == expected


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", list(model.CURATED_DATASETS))
def test_curated_plans_stay_in_the_jvm(spark, sf001, capsys, name):
    plan = _plan(Curated(spark, sf001).dataset(name), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_date_keys_need_no_join(spark, sf001, capsys):
    plan = _plan(Curated(spark, sf001).fact_cart_activity, capsys)
    assert "Join" not in plan and "Exchange" not in plan


def test_report_scans_prune_columns_and_push_filters(spark, sf001, capsys):
    plan = _plan(reports.run_marketing_report(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(click_id), IsNotNull(customer_id)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "<_id:" not in read_schema and ",_id:" not in read_schema


@pytest.mark.parametrize("build", [lambda c: c.fact_ad_clicks, lambda c: c.dim_shipments, lambda c: c.fact_returns, timeline.customer_events])
def test_rows_are_dealt_out_before_repeats_are_removed(spark, sf0001, build):
    plan = build(Curated(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    repeats_removed = next(i for i, line in enumerate(plan) if "Aggregate [" in line)
    assert "RepartitionByExpression" in plan[repeats_removed + 1]
