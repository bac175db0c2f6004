"""The watchlist of open orders against a plain search for each order."""

from __future__ import annotations

import pytest

from supplyscope.plans import scorecard, watchlist
from supplyscope.plans.common import facts, tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_orders(spark, folder):
    d = data_dir(folder)
    orders = {r.order_id: r for r in facts(spark, d).filter("actual_delivery is null").collect()}
    stock = {r.supplier_id: r.available_stock for r in tables(spark, d).suppliers.collect()}
    scored = sorted((-r.health_score, r.supplier_id) for r in scorecard.supplier_stats(spark, d).collect()
                    if r.health_score is not None and stock[r.supplier_id] is not None)
    rows = watchlist.open_order_risk(spark, d).collect()
    assert sorted(r.order_id for r in rows) == sorted(orders) and rows
    for r in rows:
        order = orders[r.order_id]
        best = next((s for _, s in scored if s != r.supplier_id and stock[s] >= r.quantity), None)
        assert r.backup_supplier_id == best
        assert r.order_value == (None if order.unit_price is None else order.quantity * order.unit_price)
        band = None if r.p_late is None else "HIGH" if r.p_late > 0.6 else "MEDIUM" if r.p_late > 0.35 else "LOW"
        assert r.risk_band == band and (r.advice is None) == (band is None)
