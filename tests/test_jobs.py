"""Warehouse jobs, incremental maintenance and streaming on small data."""

from __future__ import annotations

import os
import threading

import pytest

from shopwright import model
from shopwright.plans import warehouse
from shopwright.plans.curated import Curated
from shopwright.sources.staging import read_sources


def _counts(df, label):
    return {r[label]: r.rows for r in df.collect()}


def test_build_then_resume_after_a_stop_keeps_exact_counts(spark, sf0001, scratch_dir):
    expected = {name: Curated(spark, sf0001).dataset(name).count() for name in model.CURATED_DATASETS}
    work = os.path.join(scratch_dir, "build")
    build = warehouse.WarehouseBuild(spark, work, database="dw_resume_test")
    build.stage(read_sources(spark, sf0001))
    build.curate(names=model.CURATED_DATASETS[:4])
    # an interrupted write: part files without a commit marker
    Curated(spark, build.raw_root).fact_returns.limit(3).write.mode("overwrite").parquet(build.curated_path("fact_returns"))
    os.remove(os.path.join(build.curated_path("fact_returns"), "_SUCCESS"))
    resumed = _counts(warehouse.resume_warehouse_build(spark, read_sources(spark, sf0001), work, "dw_resume_test"), "table")
    for name, n in expected.items():
        assert resumed[name] == n, name
    rerun = _counts(warehouse.build_warehouse(spark, read_sources(spark, sf0001), work, "dw_resume_test"), "table")
    assert rerun == resumed


def test_independent_outputs_are_written_side_by_side(spark, sf0001, scratch_dir, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def write_once_both_have_begun(df, path):
        both.wait()
        df.write.parquet(path)

    monkeypatch.setattr(warehouse, "write_curated", write_once_both_have_begun)
    build = warehouse.WarehouseBuild(spark, os.path.join(scratch_dir, "build"), raw_root=sf0001)
    assert build.curate(["dim_reviews", "dim_customers"]).where("rows > 0").count() == 2


def test_resume_replaces_outputs_of_an_earlier_build(spark, sf0001, scratch_dir):
    work, sources = os.path.join(scratch_dir, "build"), read_sources(spark, sf0001)
    warehouse.build_warehouse(spark, sources, work, "dw_stale_test")
    changed = sources | {"reviews": sources["reviews"].limit(10)}
    warehouse.WarehouseBuild(spark, work, "dw_stale_test").stage(changed)
    resumed = _counts(warehouse.resume_warehouse_build(spark, changed, work, "dw_stale_test"), "table")
    assert resumed["dim_reviews"] == 10


def test_command_line_lists_and_runs_jobs(spark, sf0001, scratch_dir, capsys):
    from shopwright.__main__ import available_jobs, main

    assert {"sales_report", "build_warehouse", "curate_all", "fact_order_items"} <= set(available_jobs())
    out = os.path.join(scratch_dir, "carriers")
    assert main(["run", "carrier_performance", "--raw", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_audits_read_a_loaded_warehouse(spark, sf0001, scratch_dir):
    from shopwright.plans import audits

    warehouse.build_warehouse(spark, read_sources(spark, sf0001), os.path.join(scratch_dir, "b"), "dw_audit_test")
    stored = {k: sorted(tuple(r) for r in v.collect()) for k, v in audits.audit_warehouse(spark, "dw_audit_test").items()}
    assert stored["audit_primary_keys"] == sorted(tuple(r) for r in audits.run_audit_primary_keys(spark, sf0001).collect())
    assert stored["audit_foreign_keys"] == sorted(tuple(r) for r in audits.run_audit_foreign_keys(spark, sf0001).collect())
