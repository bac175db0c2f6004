"""Hand-worked cases: published supplier scores, stock advice, sourcing and forecast examples.

The suppliers' risk, quality and stock figures and the inventory rows are the
published example values; names, towns and distances are made up for the test.
The other tables are made up too, with boundary and odd cases that data rarely hits.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from supplyscope.operators import inventory as inv
from supplyscope.operators import orders, sourcing
from supplyscope.operators import suppliers as sup
from supplyscope.operators.risk import rule_based_risk
from supplyscope.sources.tables import INVENTORY, SUPPLIERS

# Ten suppliers: id, name, km, price, rate/km, reliability, stock, storage/day, geo, strike, quality, capacity.
SUPPLIER_ROWS = [
    ("S1", "Alpha", "A", 200.0, 100.0, 2.5, 0.92, 1200, 5.0, 0.10, 0.05, 0.95, 5000),
    ("S2", "Beta", "B", 400.0, 95.0, 2.0, 0.65, 800, 4.0, 0.30, 0.20, 0.75, 4000),
    ("S3", "Gamma", "C", 300.0, 98.0, 2.2, 0.88, 1500, 6.0, 0.50, 0.15, 0.90, 6000),
    ("S4", "Delta", "D", 50.0, 105.0, 3.0, 0.97, 600, 7.0, 0.05, 0.02, 0.98, 3000),
    ("S5", "Epsilon", "E", 600.0, 90.0, 1.8, 0.70, 900, 3.0, 0.40, 0.25, 0.72, 3500),
    ("S6", "Zeta", "F", 150.0, 102.0, 2.7, 0.85, 1100, 5.5, 0.10, 0.08, 0.88, 4500),
    ("S7", "Eta", "G", 800.0, 85.0, 1.5, 0.60, 2000, 2.5, 0.60, 0.30, 0.65, 8000),
    ("S8", "Theta", "H", 250.0, 99.0, 2.4, 0.91, 750, 4.5, 0.20, 0.12, 0.93, 3000),
    ("S9", "Iota", "I", 500.0, 92.0, 1.9, 0.78, 1300, 3.5, 0.35, 0.18, 0.82, 5000),
    ("S10", "Kappa", "J", 350.0, 97.0, 2.1, 0.83, 950, 4.2, 0.25, 0.10, 0.87, 4200),
]

# Published scorecard inputs: id, orders, delayed, mean overrun -> expected health and grade.
HEALTH_CASES = [
    ("S4", 95, 4, -654.46, 91.80, "A - Low Risk"), ("S1", 96, 11, -903.81, 86.99, "A - Low Risk"),
    ("S6", 99, 11, -1120.56, 83.62, "A - Low Risk"), ("S8", 111, 19, -695.90, 82.77, "A - Low Risk"),
    ("S10", 106, 20, -1499.63, 78.48, "B - Medium Risk"), ("S3", 97, 18, -1062.53, 76.26, "B - Medium Risk"),
    ("S9", 92, 17, -2439.17, 74.03, "B - Medium Risk"), ("S2", 109, 27, -3055.30, 68.06, "B - Medium Risk"),
    ("S5", 95, 35, -2457.80, 64.09, "C - High Risk"), ("S7", 100, 40, -3086.01, 55.75, "C - High Risk"),
]


@pytest.fixture(scope="module")
def suppliers(spark):
    return spark.createDataFrame(SUPPLIER_ROWS, SUPPLIERS)


@pytest.fixture(scope="module")
def stats(spark, suppliers):
    rows = spark.createDataFrame([(s, n, d, o) for s, n, d, o, _, _ in HEALTH_CASES],
                                 "supplier_id string, total_orders long, delayed_orders long, avg_overrun double")
    attrs = suppliers.select("supplier_id", *sup.SUPPLIER_ATTRIBUTES)
    full = (rows.join(attrs, "supplier_id")
            .withColumn("delay_rate", F.col("delayed_orders") / F.col("total_orders")))
    return sup.supplier_grade(sup.supplier_health(full))


def test_published_health_scores(stats):
    got = {r.supplier_id: (r.health_score, r.grade) for r in stats.collect()}
    for sid, _, _, _, health, grade in HEALTH_CASES:
        assert got[sid] == (health, grade), sid


def test_grade_boundaries(spark):
    df = spark.createDataFrame([(80.0,), (79.99,), (65.0,), (64.99,), (50.0,), (49.99,), (None,)], "h double")
    got = [r.g for r in df.select(sup.grade_of(F.col("h")).alias("g")).collect()]
    assert got == ["A - Low Risk", "B - Medium Risk", "B - Medium Risk", "C - High Risk", "C - High Risk",
                   "D - Very High Risk", None]


def test_health_cost_term_when_overrun_positive(spark):
    base = dict(reliability_score=1.0, delay_rate=0.0, geopolitical_risk=0.0, strike_risk=0.0, quality_score=1.0)
    rows = [("A", -1.0), ("B", -2.0)]  # M = -1 + 1 = 0: the cost term is 0 for everyone
    df = spark.createDataFrame([(i, o, *base.values()) for i, o in rows],
                               "supplier_id string, avg_overrun double, " + ", ".join(f"{k} double" for k in base))
    assert {r.health_score for r in sup.supplier_health(df).collect()} == {95.0}
    rows = [("A", 10.0), ("B", 0.0)]  # M = 11: term = clip(1 - x/11, 0, 1)
    df = spark.createDataFrame([(i, o, *base.values()) for i, o in rows],
                               "supplier_id string, avg_overrun double, " + ", ".join(f"{k} double" for k in base))
    got = {r.supplier_id: r.health_score for r in sup.supplier_health(df).collect()}
    assert got == {"A": round(95 + 5 * (1 - 10 / 11), 2), "B": 100.0}


def test_report_card_contributions(stats):
    card = {r.factor: r for r in sup.supplier_report(stats.filter("supplier_id = 'S4'")).collect()}
    assert [card[f].contribution for f in sup.REPORT_MAX_POINTS] == [33.95, 23.95, 14.25, 14.7, 9.8]
    assert card["Reliability Score"].status == "good" and card["Reliability Score"].verdict == "Excellent"
    assert card["On-Time Delivery Rate"].value == 0.958


def test_high_risk_and_backups(spark, stats):
    assert sorted(r.supplier_id for r in sup.high_risk_suppliers(stats).collect()) == ["S5", "S7"]
    q = spark.createDataFrame([(1, "delay", "S1")], "scenario_id long, request_type string, supplier_id string")
    got = [r.supplier_id for r in sup_sorted(sourcing.backup_suppliers(q, stats), "backup_rank")]
    assert got == ["S4", "S6", "S8", "S10"]


def sup_sorted(df, col):
    return sorted(df.collect(), key=lambda r: r[col])


def test_failure_alternatives_and_split(spark, stats, suppliers):
    q = spark.createDataFrame([(1, "S1", 600), (2, "S7", 2000), (3, "S1", 2000), (4, "S1", 100000),
                               (5, None, 1200), (6, "s1 ", 600)],
                              "scenario_id long, supplier_id string, quantity long")
    viable = sourcing.viable_alternatives(q, stats, suppliers)
    by_q = {}
    for r in viable.collect():
        by_q.setdefault(r.scenario_id, []).append((r.alt_rank, r.supplier_id))
    assert [s for _, s in sorted(by_q[1])] == ["S4", "S6", "S8"]
    assert 2 not in by_q
    # No failed supplier, or one that matches no id exactly: every scored supplier competes.
    assert [s for _, s in sorted(by_q[5])] == ["S1", "S3", "S9"]
    assert [s for _, s in sorted(by_q[6])] == ["S4", "S1", "S6"]
    split = sourcing.order_split(q, stats, suppliers)
    rows = {}
    for r in split.collect():
        rows.setdefault(r.scenario_id, []).append((r.split_rank, r.supplier_id, r.take))
    assert sorted(rows[3]) == [(1, "S4", 600), (2, "S6", 1100), (3, "S8", 300)]
    assert sorted(rows[5]) == [(1, "S4", 600), (2, "S1", 600)]
    assert len(rows[4]) == 9 and sum(t for _, _, t in rows[4]) == 11100 - 1200
    cov = {r.scenario_id: (r.covered_units, r.fully_covered, r.split_suppliers)
           for r in sourcing.split_summary(q, stats, suppliers).collect()}
    assert cov[3] == (2000, True, 3) and cov[4][:2] == (9900, False)
    for scenario, listed in rows.items():
        assert cov[scenario][::2] == (sum(t for _, _, t in listed), sum(t > 0 for _, _, t in listed))


def test_cost_breakdown_example(spark, suppliers):
    q = spark.createDataFrame([(1, "S4", 500, None)],
                              "scenario_id long, supplier_id string, quantity long, avg_delay_days double")
    r = sourcing.cost_breakdown(q, suppliers).collect()[0]
    assert (r.unit_cost, r.transport_cost, r.storage_cost, r.total) == (52500.0, 150.0, 14.0, 52664.0)
    assert (r.unit_pct, r.transport_pct, r.storage_pct) == (99.7, 0.3, 0.0)


def test_rule_based_risk_example(suppliers):
    r = rule_based_risk(suppliers).filter("supplier_id = 'S7' AND month = 7").collect()[0]
    assert (round(r.p_late, 6), round(r.p_partial, 6), round(r.p_quality_issue, 6)) == (0.43, 0.16, 0.105)


def test_stock_advice(spark, suppliers, stats):
    stamp = dt.datetime(2026, 1, 1)
    rows = [(f"M{i + 1}", f"Mat {i + 1}", s, lvl, 2000, use, stamp) for i, (s, lvl, use) in enumerate(
        [(300, 500, 45), (150, 400, 60), (400, 600, 55), (800, 1000, 80), (1200, 1500, 100), (950, 1200, 90),
         (280, 500, 65), (600, 800, 70)])]
    rows += [("M9", "Warn", 110, 100, 500, 10, stamp), ("M10", "Ok", 120, 100, 500, 0, stamp),
             ("M10", "Ok old", 5, 100, 500, 1, dt.datetime(2025, 1, 1))]
    latest = inv.latest_counts(spark.createDataFrame(rows, INVENTORY))
    best = sup.best_supplier(stats, suppliers)
    assert [(r.supplier_id, r.lead_time_days) for r in best.collect()] == [("S4", 2)]
    plan = {r.material_id: r for r in inv.replenishment_plan(latest, best).collect()}
    assert [plan[f"M{i}"].days_left for i in range(1, 9)] == [6, 2, 7, 10, 12, 10, 4, 8]
    assert [plan[f"M{i}"].action for i in range(1, 9)] == [
        "order_within", "order_today", "order_within", "reorder_in", "reorder_in", "reorder_in", "order_within",
        "reorder_in"]
    assert [plan[f"M{i}"].days_to_order for i in range(1, 9)] == [4, 0, 5, 8, 10, 8, 2, 6]
    assert {plan[f"M{i}"].alert_status for i in range(1, 9)} == {"CRITICAL"}
    assert plan["M9"].alert_status == "WARNING" and plan["M10"].alert_status == "OK"
    assert plan["M10"].days_left is None and plan["M10"].action is None and plan["M10"].order_now is False


FORECAST_CASES = {
    "rising": ([(1, 100), (2, 200), (3, 300)], [(4, 400, 400, 1.0), (5, 500, 500, 1.0), (6, 600, 600, 1.0)]),
    "falling": ([(1, 300), (2, 200), (3, 100)], [(4, 0, 0, 1.0), (5, 0, -100, 1.0), (6, 0, -200, 1.0)]),
    "single": ([(5, 250)], [(6, 250, 250, 1.0), (7, 250, 250, 1.0), (8, 250, 250, 1.0)]),
    "gap": ([(1, 100), (12, 210)], [(1, 142, 220, 0.645), (2, 230, 230, 1.0), (3, 240, 240, 1.0)]),
}


def test_enrichment_nulls_and_early_delivery(spark, suppliers):
    mats = spark.createDataFrame([("M1",)], "material_id string")
    d = dt.date
    rows = [("A", 1, "S4", "M1", 100, d(2024, 10, 1), d(2024, 10, 5), d(2024, 10, 3), 100, 0, 10.0, None, None),
            ("B", 1, "S4", "M1", 100, d(2024, 3, 1), d(2024, 3, 5), None, None, None, 10.0, None, None),
            ("C", 1, "S4", "M1", 300, d(2024, 7, 1), d(2024, 7, 5), d(2024, 7, 12), 80, 5, None, None, None),
            ("D", 1, "S99", "M1", 1, d(2024, 7, 1), d(2024, 7, 5), d(2024, 7, 12), 1, 0, 1.0, None, None)]
    cur = spark.createDataFrame(rows, orders.PURCHASE_ORDERS_SCHEMA)
    got = {r.order_id: r for r in orders.enrich_orders(cur, suppliers, mats).collect()}
    assert set(got) == {"A", "B", "C"}
    assert got["A"].delay_days == 0 and got["A"].delayed == 0 and got["A"].season == "Peak"
    assert got["A"].total_cost == 1000.0 + 150.0
    assert got["B"].delay_days is None and got["B"].total_cost is None and got["B"].jit_triggered == 1
    assert got["C"].delay_days == 7 and got["C"].backup_used == 1 and got["C"].storage_cost == 49.0
    assert got["C"].partial_delivery == 1 and got["C"].quality_issue == 1 and got["C"].total_cost is None
    assert got["C"].weather_risk == 0.40


def test_question_features_with_odd_months(spark, suppliers):
    from supplyscope.models.features import delay_question_rows

    q = spark.createDataFrame([(1, "S4", 500, 0), (2, "S4", 500, 13), (3, "S4", 500, None), (4, "S4", 500, 7),
                               (5, "S404", 500, 7)], "scenario_id long, supplier_id string, quantity long, month int")
    got = {r.scenario_id: (r.weather_risk, r.transport_cost) for r in delay_question_rows(q, suppliers).collect()}
    assert got == {1: (0.1, 150.0), 2: (0.1, 150.0), 3: (0.1, 150.0), 4: (0.4, 150.0)}


def test_resolve_references(spark, suppliers):
    # Made-up references: an id, a name, a name shared by two ids, a miss and a null.
    dim = suppliers.unionByName(suppliers.filter("supplier_id = 'S7'").withColumn("supplier_id", F.lit("S70")))
    q = spark.createDataFrame([(1, "S4"), (2, "Alpha"), (3, "Eta"), (4, "nobody"), (5, None)],
                              "scenario_id long, ref string")
    got = {r.scenario_id: r.resolved for r in sourcing.resolve_references(
        q, dim, "ref", "supplier_id", "supplier_name", "resolved").collect()}
    assert got == {1: "S4", 2: "S1", 3: "S7", 4: None, 5: None}


def test_stock_level_top_k_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    # Made-up candidates: many share a few stock levels, the rest are spread.
    rows = [(i + 1, f"X{i}", rnd.choice([100, 200, 300]) if i % 2 else rnd.randint(1, 5000)) for i in range(400)]
    cand = spark.createDataFrame(rows, "_r long, supplier_id string, available_stock long")
    got = {r._lvl: (r.available_stock, [tuple(x) for x in r._top])
           for r in sourcing.stock_level_top_k(cand, 4).collect()}
    assert len(got) == len({st for _, _, st in rows})
    for lvl, (stock, top) in got.items():
        expect = sorted(row for row in rows if row[2] >= stock)[:4]
        assert top == expect


def test_delay_trend_counts_calendar_months(spark):
    """Made-up orders around a turn of the year; February has none."""
    rows = [("S1", "2024-11-03", 1), ("S1", "2024-12-30", 0), ("S1", "2025-01-02", 1), ("S1", "2025-01-09", 1), ("S1", "2025-03-01", 0),
            ("S1", "2025-04-01", None), ("S1", "2025-08-01", 1)]
    facts = spark.createDataFrame(rows, "supplier_id string, day string, delayed int").selectExpr(
        "supplier_id", "date(day) order_date", "delayed")
    got = {r.order_month: (r.delivered_orders, r.delayed_orders, r.recent_delay_rate, r.earlier_delay_rate)
           for r in sup.delay_trend(facts).collect()}
    assert got == {"2024-11": (1, 1, 1.0, None), "2024-12": (1, 0, 0.5, None), "2025-01": (2, 2, 0.75, None),
                   "2025-03": (1, 0, 2 / 3, 0.5), "2025-08": (1, 1, 1.0, 0.0)}
