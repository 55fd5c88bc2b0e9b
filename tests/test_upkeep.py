"""Jobs on a warehouse that exists already, and those that number or place rows of large tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopwright import model
from shopwright.operators.ranking import number_rows
from shopwright.plans import clustered, operations, publish, reconcile, timeline
from shopwright.plans.refresh import GrowingWarehouse
from shopwright.plans.warehouse import Warehouse
from shopwright.sources.raw import RAW_TABLES, read_raw
from shopwright.sources.staging import filled_columns


@pytest.mark.parametrize("job, sql", [
    (timeline.run_customer_timeline, timeline.CUSTOMER_TIMELINE_SQL),
    (reconcile.run_reconcile_raw_rows, reconcile.RECONCILE_RAW_ROWS_SQL),
    (operations.run_stockout_days, operations.STOCKOUT_DAYS_SQL),
    (operations.run_stock_reorder_alerts, operations.STOCK_REORDER_ALERTS_SQL),
])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_equals_its_sql(spark, request, duckdb_over, compare, tables, job, sql):
    root = request.getfixturevalue(tables)
    con = duckdb_over(root)
    con.execute(f"CREATE VIEW supply_terms AS SELECT * FROM read_parquet('{root}/supply_terms.parquet')")
    compare(job(spark, root), con, sql)


def test_raw_rows_add_up(spark, odd):
    found = Counter()
    for row in reconcile.run_reconcile_raw_rows(spark, odd).collect():
        found[row.dataset] += row.rows
    assert found == {name: read_raw(spark, odd, name).count() for name in RAW_TABLES}


def test_one_large_group_is_numbered_by_many_tasks(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("g"), (F.col("id") * 7919 % 20_000).alias("v")).union(spark.createDataFrame([(2, 5), (2, 5), (2, 1)], "g int, v long"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = number_rows(rows, ["g"], ["v"])
        assert found.where("g = 1 AND position = v + 1").count() == 20_000
        assert sorted((r.v, r.position) for r in found.where("g = 2").collect()) == [(1, 1), (5, 2), (5, 3)]
        # The stored ranges show how the large group was shared out.
        sizes = spark.read.parquet(*found.inputFiles()).where("g = 1").groupBy("__range").count().collect()
        assert len(sizes) >= 6 and max(r["count"] for r in sizes) < 8_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_lookups_read_few_blocks(spark, sf001, scratch_dir):
    shop = Warehouse(spark, sf001)
    lines = clustered.sales_lines(shop.fact_order_items, shop.fact_orders).cache()
    path = os.path.join(scratch_dir, "lines")
    clustered.write_clustered(lines, path)
    stored = clustered.read_clustered(spark, path)
    assert stored.drop("block").exceptAll(lines).count() == 0 and stored.count() == lines.count()
    blocks = spark.read.parquet(f"{path}/blocks").toPandas()
    assert len(blocks) >= 64 and stored.groupBy("block").count().agg(F.max("count")).first()[0] * 32 <= lines.count()
    for column in clustered.LOOKUPS:
        values = [r[0] for r in lines.select(column).where(f"{column} IS NOT NULL").distinct().collect()]
        low, high = blocks[f"lowest_{column}"], blocks[f"highest_{column}"]
        assert sum(((low <= v) & (v <= high)).sum() for v in values) <= len(values) * len(blocks) / 2
    someone = lines.where("customer_id IS NOT NULL").first().customer_id
    assert clustered.read_clustered(spark, path, customer_id=someone).count() == lines.where(F.col("customer_id") == someone).count()


def test_merged_files_may_differ_in_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "notes.parquet")
    spark.createDataFrame([(1, "x"), (2, None)], "a long, b string").write.parquet(path)
    spark.createDataFrame([(3, 1.5)], "a long, c double").write.mode("append").parquet(path)
    found = {(r.column, r.type, r.filled) for r in filled_columns(spark, scratch_dir, ("notes",), "merged_test").collect()}
    assert found == {("a", "bigint", 3), ("b", "string", 1), ("c", "double", 1)}


def halves(spark, root):
    """The raw tables cut in two by their first id, so that orders, lines and returns of both halves meet."""
    for part in (0, 1):
        yield {n: df.where(F.coalesce(F.abs(F.xxhash64(*df.columns)) % 2, F.lit(0)) == part) for n in RAW_TABLES for df in [read_raw(spark, root, n)]}


def test_warehouse_takes_in_extracts_and_forgets_customers(spark, sf0001, scratch_dir, monkeypatch):
    first, second = halves(spark, sf0001)
    warehouse = GrowingWarehouse(spark, os.path.join(scratch_dir, "warehouse"))
    assert warehouse.take_in(first)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(GrowingWarehouse, "_update_inventory", stop)
        warehouse.take_in(second)
    assert warehouse.take_in(second) and not warehouse.take_in(second)
    whole = Warehouse(spark, sf0001)
    for name in model.WAREHOUSE_TABLES:
        assert Counter(warehouse.table(name).collect()) == Counter(whole.table(name).collect()), name

    gone = whole.fact_orders.select("customer_id").where("customer_id % 3 = 0")
    warehouse.erase_customers(gone)
    people = {r.customer_id for r in gone.collect()}
    kept = {r.order_id for r in whole.fact_orders.collect() if r.customer_id not in people}
    assert {r.order_id for r in warehouse.table("fact_orders").collect()} == kept
    for name in ("dim_customers", "fact_ad_clicks", "dim_reviews", "fact_web_sessions", "fact_cart_activity"):
        assert not people & {r.customer_id for r in warehouse.table(name).select("customer_id").distinct().collect()}


def test_published_tables_come_from_one_build(spark, scratch_dir):
    pointer, builds = os.path.join(scratch_dir, "published"), [os.path.join(scratch_dir, f"build {i}") for i in range(2)]
    for i, build in enumerate(builds):
        for name, spec in model.WAREHOUSE_TABLES.items():
            spark.createDataFrame([(None,) * len(spec.columns)] * (i + 1), spec.ddl()).write.parquet(f"{build}/{name}")
        if i:
            assert {df.count() for df in publish.published_tables(spark, pointer).values()} == {1}
        publish.publish(spark, pointer, build)
    assert {df.count() for df in publish.published_tables(spark, pointer).values()} == {2}
    with pytest.raises(ValueError, match="no finished"):
        publish.publish(spark, pointer, os.path.join(scratch_dir, "none"))
