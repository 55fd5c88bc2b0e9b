"""Approximate aggregates, samples and co-purchase clusters against exact computations."""

from __future__ import annotations

import math
from collections import defaultdict

from shopwright.plans import approximate, graph, sales


def test_clickers_within_error_bounds(spark, sf001, duckdb_over):
    got = {r.campaign_id: r.approx_customers for r in approximate.run_approx_clickers_per_campaign(spark, sf001).collect()}
    exact = dict(duckdb_over(sf001).execute(approximate.EXACT_CLICKERS_PER_CAMPAIGN_SQL).fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v if v else float(got[k] != 0) for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_quantiles_within_rank_error(spark, sf001, duckdb_over):
    rows = duckdb_over(sf001).execute(approximate.EXACT_ORDER_VALUE_RANKS_SQL).fetchall()
    by_year = defaultdict(list)
    for year, value, rank, n in rows:
        by_year[year].append((value, rank, n))
    got = approximate.run_approx_order_value_quantiles(spark, sf001).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        values = by_year[r.year]
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [rank for value, rank, _ in values if math.isclose(value, v, abs_tol=1e-9)]
            assert ranks, f"{v} is not a value of {r.year}"
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_top_cart_products_match_exact(spark, sf001, compare, duckdb_over):
    compare(approximate.run_approx_top_cart_products(spark, sf001), duckdb_over(sf001), approximate.TOP_CART_PRODUCTS_SQL)


def test_sample_is_reproducible_and_stratified(spark, sf001, duckdb_over):
    first = approximate.run_sample_order_lines_by_category(spark, sf001)
    again = approximate.run_sample_order_lines_by_category(spark, sf001).repartition(3)
    a = sorted((r.order_id, r.product_id) for r in first.collect())
    assert a == sorted((r.order_id, r.product_id) for r in again.collect())
    assert len(a) == len(set(a))
    counts = defaultdict(int)
    for r in first.collect():
        counts[r.category] += 1
    for category, n in duckdb_over(sf001).execute(approximate.CATEGORY_LINES_SQL).fetchall():
        expected = 0.01 * n
        assert abs(counts.get(category, 0) - expected) <= 4 * math.sqrt(expected) + 1


def _components_by_search(pairs):
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            for nxt in adj[stack.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        low = min(seen)
        for v in seen:
            comp[v] = (low, len(seen))
    return comp


def test_components_match_graph_search(spark, sf001):
    pairs = [(r.product_a, r.product_b) for r in sales.run_basket_pairs(spark, sf001).collect()]
    got = {r.product_id: (r.component, r.size) for r in graph.run_product_copurchase_components(spark, sf001).collect()}
    assert got == _components_by_search(pairs)


def test_components_on_a_chain_and_a_star(spark):
    # made-up graph: a chain 9-7-5-3 (needs several rounds) and a separate pair 20-30
    edges = spark.createDataFrame([(9, 7), (7, 5), (5, 3), (20, 30), (30, 20)], "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {9: 3, 7: 3, 5: 3, 3: 3, 20: 20, 30: 20}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 300)], "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(chain).collect()}
    assert got == {i: 1 for i in range(1, 301)}
