"""URL rules and vector search against their SQL and on odd rows."""

from __future__ import annotations

import math

import pytest
from conftest import duck, rows_of_duck, rows_of_spark

from shopwright.llm import url_rules, vector_search


@pytest.mark.parametrize(("run", "sql"), [(url_rules.run_judge_urls, url_rules.PAGE_VERDICTS_SQL), (vector_search.run_nearest_vectors, vector_search.NEAREST_VECTORS_SQL)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_results_equal_the_sql(spark, run, sql, tables, request):
    root = request.getfixturevalue(tables)
    con = duck(root)
    for name in ("pages", "embeddings"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    assert sorted(rows_of_spark(run(spark, root)), key=repr) == sorted(rows_of_duck(con, sql)[1], key=repr)


def test_rules_on_odd_urls(spark):
    urls = ["HTTP://A.Example.COM/en/x?q", "http://notexample.com/en/", "http://example.com", "no url", None, "http://", "x://example.com/en/y#z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'old' AS verdict")
    rules = spark.sql("SELECT * FROM VALUES ('example.com', '/en/', 'block'), ('example.com', '/en/y', 'allow'), (NULL, '/', 'block') AS r(host, path, verdict)")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[6] == ("example.com", "/en/y", "example.com/en/y", "allow")
    assert [found[i][2] for i in range(1, 6)] == [None] * 5 and found[4] == ("", "", None, "allow")
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 7


def test_ties_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [1.0, 1.0]), (2, [1.0, -1.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [9.0, 9.0]), (8, [0.5, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0"), k=5).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 65536), (2, 3, 65536), (3, 8, 32768)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_scores_of_large_components_are_exact(spark):
    rows = [(i, [1e6 * (i % 7 - 3) + i / 3, -2e6 + i, 3.5e7 if i % 11 == 0 else 0.25]) for i in range(60)] + [(60, [1e12, -1e12, 1.0]), (61, [1e12, 1e12, 2.0])]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    limit = 2**63 - 1
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=4).orderBy("query_id", "rank").collect()
    scores = {q: sorted((-min(limit, max(-limit, sum(a * b for a, b in zip(whole[q], v, strict=True)))), i) for i, v in whole.items() if i != q)[:4] for q in (0, 20, 40, 60)}
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(q, i, -score) for q, best in scores.items() for score, i in best]
