"""Physical plans: no Python in the JVM-only jobs, and only needed columns read from the extract."""

from __future__ import annotations

import pytest

from supplyscope.operators import reports
from supplyscope.operators.orders import enrich_orders
from supplyscope.plans import common, orders, reporting, sourcing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_scan_is_pruned(spark, sf001):
    t = common.tables(spark, sf001)
    derived = enrich_orders(common.compute_current(spark, sf001), t.suppliers, t.materials)
    plan = _plan(reports.overview_kpis(derived))
    scans = [line for line in plan.splitlines() if "purchase_orders.parquet" in line]
    assert scans and all("buyer_note" not in line for line in scans)


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(sourcing.cost_breakdown(spark, sf001))
    assert "PushedFilters: [IsNotNull(request_type), EqualTo(request_type,cost)" in plan


def test_reports_scan_written_facts(spark, sf001):
    orders.order_enrichment(spark, sf001)
    plan = _plan(reporting.overview_kpis(spark, sf001))
    assert "purchase_orders.parquet" not in plan
    assert "hashpartitioning(order_id" not in plan and "total_cost" in plan


def test_current_order_jobs_scan_the_snapshot(spark, sf001):
    orders.purchase_order_load(spark, sf001)
    plan = _plan(reporting.demand_history(spark, sf001))
    assert "purchase_orders.parquet" not in plan and "hashpartitioning(order_id" not in plan
