"""Best suppliers per question against scoring every pair."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from supplyscope.models import features as feat
from supplyscope.models import bounds, training
from supplyscope.operators import choices
from supplyscope.plans import choosing, modeling, scorecard
from supplyscope.plans.common import tables


def _every_pair(spark, folder, kind):
    """Each question with each supplier and its unrounded probability of a late delivery."""
    t = tables(spark, folder)
    asked = t.sourcing_requests.filter(F.col("request_type") == kind).select("scenario_id", "quantity", "month")
    pairs = asked.crossJoin(t.suppliers.select("supplier_id"))
    scored = training.p_late(modeling.delay_model(spark, folder), feat.delay_question_rows(pairs, t.suppliers))
    return scored.select("scenario_id", "supplier_id", "quantity", "price_per_unit", "transport_cost", "p_late").collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lowest_delay_equals_every_pair(spark, request, scale):
    folder = request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[scale])
    expected = {}
    for r in _every_pair(spark, folder, "delay"):
        expected.setdefault(r.scenario_id, []).append((round(1000 * r.p_late) / 10, r.supplier_id))
    got = {}
    for r in choosing.lowest_delay_suppliers(spark, folder).orderBy("scenario_id", "risk_rank").collect():
        got.setdefault(r.scenario_id, []).append((r.delay_pct, r.supplier_id))
        pct = {s: p for p, s in expected[r.scenario_id]}
        assert r.asked_delay_pct == pct.get(r.asked_supplier_id)
    assert got == {k: sorted(v)[:4] for k, v in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendations_equal_every_pair(spark, request, scale):
    folder = request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[scale])
    health = {r.supplier_id: r.health_score for r in scorecard.supplier_stats(spark, folder).collect()}
    lines = [(r.price_per_unit, r.distance_km * r.transport_cost_per_km)
             for r in tables(spark, folder).suppliers.collect() if r.distance_km is not None]
    expected = {}
    for r in _every_pair(spark, folder, "recommend"):
        most = max(r.quantity * p + f for p, f in lines)
        h = health.get(r.supplier_id)
        score = (30 * (1 - (r.quantity * r.price_per_unit + r.transport_cost) / most) + 40 * (1 - r.p_late)
                 + 0.3 * (50 if h is None else h))
        expected.setdefault(r.scenario_id, []).append((-score, r.supplier_id))
    got = {}
    for r in choosing.recommend_top_suppliers(spark, folder).orderBy("scenario_id", "rec_rank").collect():
        got.setdefault(r.scenario_id, []).append((r.supplier_id, r.final_score))
        assert r.tier == "best" or r.rec_rank > 1
    assert got.keys() == expected.keys()
    for scenario, rows in got.items():
        best = sorted(expected[scenario])[:3]
        assert [s for s, _ in rows] == [s for _, s in best]
        assert all(abs(a + b) < 0.0051 for (_, a), (b, _) in zip(rows, best))


def test_contenders_hold_the_best_at_every_point(spark):
    """Lines made up for the test, with copies and lines that meet at the ends."""
    rng = random.Random(4)
    rows = [(f"S{i:03}", 0, float(rng.randint(0, 40)), float(rng.randint(0, 40))) for i in range(300)]
    rows += [(f"T{i}", 0, 40.0, 12.0) for i in range(9)]
    left = {r.supplier_id for r in choices.contenders(
        spark.createDataFrame(rows, "supplier_id string, all int, at_low double, at_high double"), "all", 3).collect()}
    for step in range(1, 51):
        best = sorted((-(low + (high - low) * step / 50), name) for name, _, low, high in rows)[:3]
        assert {name for _, name in best} <= left
    assert len(left) < 60


def test_highest_lines_follow_the_dearest_supplier():
    lines = [(1.0, 50.0), (2.0, 10.0), (3.0, 0.0), (1.5, 5.0), (3.0, -4.0)]
    found = choices.highest_lines(lines, 0.5, 100.0)
    for q in range(1, 100):
        _, price, fixed = [line for line in found if line[0] <= q][-1]
        assert abs(price * q + fixed - max(p * q + f for p, f in lines)) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cheapest_suppliers_equal_every_pair(spark, request, scale):
    folder = request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[scale])
    t = tables(spark, folder)
    asked = t.sourcing_requests.filter("request_type = 'overrun'").drop("supplier_id")
    pairs = asked.crossJoin(t.suppliers.select("supplier_id"))
    expected = {}
    for r in modeling.overrun_totals(spark, folder, pairs).filter("total_cost is not null").collect():
        expected.setdefault(r.scenario_id, []).append((r.total_cost, r.supplier_id, r.baseline_cost, r.predicted_overrun))
    got = {}
    for r in choosing.cheapest_suppliers(spark, folder).orderBy("scenario_id", "cost_rank").collect():
        got.setdefault(r.scenario_id, []).append((r.total, r.supplier_id, r.baseline, r.overrun))
    assert got == {s: [(round(t), i, round(b), round(o)) for t, i, b, o in sorted(rows)[:3]] for s, rows in expected.items()}
    assert choosing.overrun_pairs(spark, folder).count() < pairs.count()


def test_answer_range_holds_every_answer():
    """Two small trees made up for the test, against all inputs of a grid."""
    nodes = pd.DataFrame([(0, 0, 1, 2, 0, 5.0, 0.0), (0, 1, -1, -1, -1, 0.0, 1.0), (0, 2, 3, 4, 1, 2.0, 0.0), (0, 3, -1, -1, -1, 0.0, -4.0),
                          (0, 4, -1, -1, -1, 0.0, 9.0), (1, 0, 1, 2, 1, 3.0, 0.0), (1, 1, -1, -1, -1, 0.0, 2.0), (1, 2, -1, -1, -1, 0.0, 0.5)],
                         columns=["tree", "id", "left", "right", "feature", "threshold", "value"])
    leaves = bounds.leaves_of(nodes, 2)

    def answer(a: int, b: int) -> float:
        return (1.0 if a <= 5 else -4.0 if b <= 2 else 9.0) + (2.0 if b <= 3 else 0.5)

    for a in range(8):
        for b in range(5):
            for wide in range(4):
                least, most = bounds.answer_range(leaves, np.array([[a, b]]), np.array([[a + wide, b + wide]]))
                inside = [answer(x, y) for x in range(a, a + wide + 1) for y in range(b, b + wide + 1)]
                assert least[0] <= min(inside) and max(inside) <= most[0]
                assert wide or least[0] == most[0] == inside[0]


def test_few_suppliers_are_left_per_group_of_questions(spark):
    """Suppliers, questions and one tree made up for the test: the three cheapest stay, and hardly any others."""
    nodes = pd.DataFrame([(0, 0, 1, 2, 0, 50.0, 0.0), (0, 1, 3, 4, 1, 20.0, 0.0), (0, 2, -1, -1, -1, 0.0, 300.0),
                          (0, 3, -1, -1, -1, 0.0, -40.0), (0, 4, -1, -1, -1, 0.0, 120.0)],
                         columns=["tree", "id", "left", "right", "feature", "threshold", "value"])
    leaves = bounds.leaves_of(nodes, 2)
    assert [bounds.thresholds(leaves, i) for i in (0, 1)] == [[50.0], [20.0]]
    rng = random.Random(7)
    rows = [(f"S{i:04}", float(rng.randint(1, 99)), rng.uniform(5, 9), rng.uniform(10, 400)) for i in range(3_000)]
    suppliers = spark.createDataFrame(rows, "supplier_id string, distance double, price_per_unit double, transport double")
    ranges = {0: (4, 8, 8.0), 1: (17, 20, 20.0), 2: (40, 60, 60.0)}
    groups = spark.createDataFrame([((g,), *ends) for g, ends in ranges.items()],
                                   "group struct<cell: int>, low long, high long, quantity double")
    left = {}
    for r in choices.cheapest_per_group(suppliers, groups, leaves, ["distance", "quantity"], 3).collect():
        left.setdefault(r.group.cell, set()).add(r.supplier_id)
    for g, (low, high, _) in ranges.items():
        for q in range(low, high + 1):
            totals = sorted((q * p + t + (300.0 if d > 50 else 0.0 if q <= 20 else 120.0), s) for s, d, p, t in rows)
            assert {s for _, s in totals[:3]} <= left[g]
        assert len(left[g]) < 60
