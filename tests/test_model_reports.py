"""Model reports and question answers on small rows whose results are worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from supplyscope.models import training
from supplyscope.plans import explaining, modeling
from supplyscope.plans.common import tables
from tests.conftest import data_dir


def test_classification_report_values(spark):
    # Two late orders found and one missed; one punctual order taken for late, four right.
    pairs = [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] + [(0, 0)] * 4
    rows = training.classification_report(spark.createDataFrame(pairs, "delayed int, prediction int")).collect()
    got = {r.class_name: (r.precision, r.recall, r.f1, r.support) for r in rows}
    assert got["Delayed"] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3))
    assert got["On-Time"] == pytest.approx((4 / 5, 4 / 5, 4 / 5, 5))
    assert got["macro avg"] == pytest.approx((11 / 15, 11 / 15, 11 / 15, 8))
    assert got["weighted avg"] == pytest.approx((0.75, 0.75, 0.75, 8))
    assert got["accuracy"] == pytest.approx((0.75, 0.75, 0.75, 8))


def test_regression_metrics_values(spark):
    scored = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (6.0, 4.0)], "actual double, guess double")
    got = {r.metric: (r.value, r.rows) for r in training.regression_metrics(scored, "actual", "guess").collect()}
    assert got["r2"] == (pytest.approx(1 - 5 / 14), 3) and got["mae"] == (pytest.approx(1.0), 3)
    level = spark.createDataFrame([(3.0, 1.0), (3.0, 5.0)], "actual double, guess double")
    assert {r.metric: r.value for r in training.regression_metrics(level, "actual", "guess").collect()} == {
        "r2": None, "mae": 2.0}


def test_scaling_statistics_values(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {r.feature: (r.position, r.train_rows, r["mean"], r.std)
           for r in training.scaling_stats(rows, ["a", "b"]).collect()}
    assert got == {"a": (0, 2, 2.0, 1.0), "b": (1, 2, 5.0, 0.0)}


def test_importance_is_the_mean_absolute_value(spark):
    shap = spark.createDataFrame([("x", 0, 0.2), ("x", 0, -0.4), ("y", 1, 0.6), ("y", 1, -0.2), ("z", 2, 0.0)],
                                 "feature string, position int, shap_value double")
    got = {r.feature: (round(r.impact, 9), r.importance_rank) for r in explaining.importance(shap).collect()}
    assert got == {"y": (0.4, 1), "x": (0.3, 2), "z": (0.0, 3)}


def test_explanations_and_severity_at_their_bounds(spark):
    values = [("quantity", 0, 0.09), ("distance_km", 1, 0.05), ("strike_risk", 2, 0.03), ("weather_risk", 3, 0.0),
              ("quality_score", 4, -0.2)]
    shap = spark.createDataFrame([(1, f, p, 10.0, v) for f, p, v in values],
                                 "scenario_id long, feature string, position int, feature_value double, shap_value double")
    got = {r.feature: (r.impact, r.strength, r.explain_rank) for r in explaining.describe(shap, "scenario_id").collect()}
    assert got == {"quantity": ("increases", "strongly", 1), "distance_km": ("increases", "moderately", 2),
                   "strike_risk": ("increases", "slightly", 3), "weather_risk": ("reduces", "slightly", 4),
                   "quality_score": ("reduces", "strongly", 5)}
    colours = {r.feature: r.severity for r in explaining.severity(shap).collect()}
    assert colours == {"quantity": "red", "distance_km": "amber", "strike_risk": "amber", "weather_risk": "green",
                       "quality_score": "green"}


def test_cross_validation_summary(spark):
    rows = modeling.cross_validate_delay(spark, data_dir("sf0.001"), folds=3, numTrees=3, maxDepth=3).collect()
    folds = {r.fold: r for r in rows}
    whole = folds.pop(0)
    mean = sum(r.accuracy for r in folds.values()) / 3
    spread = math.sqrt(sum((r.accuracy - mean) ** 2 for r in folds.values()) / 3)
    assert sorted(folds) == [1, 2, 3] and all(r.std_accuracy is None for r in folds.values())
    assert whole.rows == sum(r.rows for r in folds.values()) == modeling.delay_features(spark, data_dir("sf0.001")).count()
    assert (whole.accuracy, whole.std_accuracy) == (pytest.approx(mean), pytest.approx(spread))


def test_questions_are_answered_with_their_suppliers_figures(spark):
    d = data_dir("sf0.001")
    suppliers = {r.supplier_id: r for r in tables(spark, d).suppliers.collect()}
    asked = {r.scenario_id: r for r in tables(spark, d).sourcing_requests.collect()}
    late = modeling.predict_delay(spark, d).collect()
    assert late and all(0 <= r.p_late <= 1 and asked[r.scenario_id].request_type == "delay" for r in late)
    for r in late:
        s = suppliers[r.supplier_id]
        assert r.transport_cost == pytest.approx(s.distance_km * s.transport_cost_per_km)
    explained = explaining.explain_orders(spark, d).groupBy("scenario_id").agg(
        F.count("*").alias("n"), F.max("explain_rank").alias("last"), F.max("p_late").alias("p_late")).collect()
    assert {r.scenario_id: r.p_late for r in explained} == {r.scenario_id: r.p_late for r in late}
    assert all(r.n == r["last"] == 8 for r in explained)

    coefficients = {r.term: r.coefficient for r in modeling.train_cost_model(spark, d).collect()}
    for r in modeling.predict_cost(spark, d).collect():
        s = suppliers[r.supplier_id]
        inputs = {"quantity": asked[r.scenario_id].quantity, "distance_km": s.distance_km,
                  "price_per_unit": s.price_per_unit, "transport_cost": s.distance_km * s.transport_cost_per_km,
                  "storage_cost": 2 * s.storage_cost_per_day}
        inputs |= {name: s[name] for name in coefficients if name not in inputs and name != "intercept"}
        expected = coefficients["intercept"] + sum(coefficients[k] * v for k, v in inputs.items() if k in coefficients)
        assert r.predicted_cost == pytest.approx(expected, rel=1e-6, abs=1e-3)
