"""Model laws: repeatable splits, class weights, AUC, MAE, least squares, save/load, Shapley values."""

from __future__ import annotations

import glob
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from supplyscope.explain import treeshap
from supplyscope.models import features as feat
from supplyscope.models import splits, training
from supplyscope.plans import explaining, modeling
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


def test_delay_features_complete(spark, d):
    rows = modeling.delay_features(spark, d)
    assert rows.columns == ["order_id", *feat.DELAY_FEATURES, "features", "delayed"]
    assert rows.filter(F.size("features") != 8).count() == 0
    assert rows.select("order_id").distinct().count() == rows.count()


def test_holdout_split_repeatable(spark, d):
    a = modeling.holdout_split(spark, d)
    b = splits.holdout_split(modeling.delay_features(spark, d).repartition(3)).select("order_id", "side")
    assert a.exceptAll(b).count() == 0
    share = a.filter("side = 'test'").count() / a.count()
    assert abs(share - 0.2) <= 0.01 or a.count() < 10_000


def test_stratified_split_counts(spark, d):
    s = modeling.stratified_split(spark, d)
    for r in s.groupBy("delayed").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("side") == "test").alias("t")
                                      ).collect():
        assert abs(r.t - round(0.2 * r.n)) <= 1
    again = splits.stratified_split(modeling.delay_features(spark, d).repartition(5)).select(
        "order_id", "delayed", "side")
    assert s.exceptAll(again).count() == 0


def test_folds_balanced(spark, d):
    f = splits.stratified_folds(modeling.delay_features(spark, d))
    counts = f.groupBy("delayed", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in counts if r.delayed == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_class_weights_law(spark, d):
    w = modeling.class_weights(spark, d).collect()
    total = sum(r.rows for r in w)
    for r in w:
        assert math.isclose(r.rows * r.weight, total / 2)


def test_delay_model_beats_chance(spark, d):
    scored = modeling.train_delay_model(spark, d)
    assert scored.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="delayed").evaluate(
        scored.withColumn("delayed", F.col("delayed").cast("double")))
    assert auc > 0.5
    report = {r.class_name: r for r in modeling.delay_classification_report(spark, d).collect()}
    assert report["accuracy"].support == scored.count()


def test_overrun_model_beats_mean(spark, d):
    scored = modeling.train_overrun_model(spark, d)
    train = modeling._overrun_split(spark, d).filter("side = 'train'")
    mean = train.agg(F.avg("cost_overrun")).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("cost_overrun") - F.col("predicted_overrun")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.col("cost_overrun") - F.lit(mean)))).first()[0]
    assert mae < base
    stats = {r.feature: r for r in modeling.overrun_feature_scaling(spark, d).collect()}
    assert [stats[f].position for f in feat.OVERRUN_FEATURES] == list(range(9))


def test_cost_model_is_least_squares(spark, d):
    coef = {r.term: r.coefficient for r in modeling.train_cost_model(spark, d).collect()}
    train = modeling._cost_train(spark, d).select(*feat.COST_FEATURES, "total_cost").toPandas()
    x = np.column_stack([np.ones(len(train)), train[feat.COST_FEATURES].to_numpy(dtype=float)])
    sol, *_ = np.linalg.lstsq(x, train["total_cost"].to_numpy(dtype=float), rcond=None)
    got = np.array([coef["intercept"], *[coef[c] for c in feat.COST_FEATURES]])
    fitted_ours, fitted_ref = x @ got, x @ sol
    assert np.allclose(fitted_ours, fitted_ref, rtol=1e-6, atol=1e-6 * np.abs(fitted_ref).max())


def test_models_survive_save_and_load(spark, d):
    rows = {r.model: r for r in modeling.model_save_load(spark, d).collect()}
    assert set(rows) == {"delay", "overrun", "cost"}
    assert all(r.max_abs_diff == 0.0 and r.rows_compared > 0 for r in rows.values())


def test_risk_bands_at_boundaries(spark):
    df = spark.createDataFrame([(1, 0.6), (2, 0.35), (3, 0.61), (4, 0.36), (5, 0.0)], "scenario_id long, p_late double")
    got = {r.scenario_id: (r.risk_band, r.advice, r.action) for r in modeling.delay_bands(df).collect()}
    assert got[1] == ("MEDIUM", "monitor", "safe_to_order") and got[2] == ("LOW", "proceed", "safe_to_order")
    assert got[3] == ("HIGH", "use_backup", "use_backup") and got[4][0] == "MEDIUM"


def test_shap_adds_up_to_the_prediction(spark, d):
    shap = explaining.delay_shap_values(spark, d)
    sums = shap.groupBy("order_id").agg(F.sum("shap_value").alias("s"), F.first("base_value").alias("b"),
                                        F.count(F.lit(1)).alias("n"))
    scored = training.p_late(modeling.delay_model(spark, d), modeling.delay_features(spark, d))
    worst = sums.join(scored, "order_id").agg(F.max(F.abs(F.col("s") + F.col("b") - F.col("p_late"))),
                                              F.min("n"), F.max("n")).first()
    assert worst[0] < 1e-6 and worst[1] == worst[2] == 8
    assert shap.select("base_value").distinct().count() == 1


def test_importance_tiers(spark, d):
    tiers = explaining.importance_tiers(spark, d).collect()
    impacts = sorted(r.impact for r in tiers)
    median = (impacts[3] + impacts[4]) / 2
    assert all(math.isclose(r.median_impact, median) for r in tiers)
    assert sum(r.tier == "high" for r in tiers) == 4


def _expected_value(by_id, nid, x, known):
    n = by_id[nid]
    if n.left < 0:
        return n.stats[1] / sum(n.stats)
    if int(n.feature) in known:
        return _expected_value(by_id, int(n.left) if x[int(n.feature)] <= n.threshold else int(n.right), x, known)
    cl, cr = sum(by_id[int(n.left)].stats), sum(by_id[int(n.right)].stats)
    return (cl * _expected_value(by_id, int(n.left), x, known)
            + cr * _expected_value(by_id, int(n.right), x, known)) / (cl + cr)


def test_shap_equals_brute_force_on_a_small_forest(spark, d, tmp_path):
    rows = modeling.delay_features(spark, d).sample(0.3, seed=7).withColumn("weight", F.lit(1.0))
    model = training.fit_delay_model(rows, numTrees=3, maxDepth=4)
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    stage = glob.glob(path + "/stages/1_*")[0]
    forest = treeshap.read_forest(spark, stage, 8)
    nodes = spark.read.parquet(stage + "/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.impurityStats").alias("stats")).toPandas()
    trees = []
    for _, g in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in g.itertuples(index=False)}
        kids = {int(c) for r in by_id.values() for c in (r.left, r.right) if c >= 0}
        trees.append((by_id, next(i for i in by_id if i not in kids)))
    x = rows.select(*feat.DELAY_FEATURES).limit(6).toPandas().to_numpy(dtype=float)
    phi = treeshap.shap_matrix(forest, x)

    def value(row, known):
        return float(np.mean([_expected_value(b, root, row, known) for b, root in trees]))

    m = 8
    for row, ph in zip(x, phi):
        v = {s: value(row, set(s)) for k in range(m + 1) for s in itertools.combinations(range(m), k)}
        for i in range(m):
            exact = sum(math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                        * (v[tuple(sorted(s + (i,)))] - v[s]) for s in v if i not in s)
            assert abs(exact - ph[i]) < 1e-9
    scored = [r.p_late for r in training.p_late(model, spark.createDataFrame(
        [tuple(map(float, r)) for r in x], feat.DELAY_FEATURES)).collect()]
    assert np.allclose(treeshap.predict(forest, x), scored, atol=1e-12)


def test_supplier_month_delay_profile(spark, d):
    prof = modeling.supplier_month_delay_profile(spark, d)
    rows = prof.collect()
    suppliers = {r.supplier_id for r in rows}
    assert len(rows) == 12 * len(suppliers)
    assert all(0.0 <= r.p_late <= 1.0 and r.delay_pct == round(100 * r.p_late, 1) for r in rows)
    # Months with the same weather risk give the same probability for a supplier.
    by = {(r.supplier_id, r.month): r.p_late for r in rows}
    s = next(iter(suppliers))
    assert by[(s, 1)] == by[(s, 2)]


def test_forest_fit_is_repeatable(spark, d):
    split = splits.stratified_split(modeling.delay_features(spark, d))
    train = split.filter("side = 'train'")
    weighted = training.with_weights(train, training.class_weights(train))
    test = split.filter("side = 'test'").limit(300)
    a = training.p_late(training.fit_delay_model(weighted, numTrees=10), test).select("order_id", "p_late")
    b = training.p_late(training.fit_delay_model(weighted.repartition(3), numTrees=10), test).select(
        "order_id", F.col("p_late").alias("q"))
    assert a.join(b, "order_id").filter(F.col("p_late") != F.col("q")).count() == 0


def test_training_partitions_grow_slower_than_large_inputs():
    assert [training.partitions_for(n) for n in (0, 400_000, 800_000)] == [8, 8, 16]
    assert training.partitions_for(8_000_000) == 24
    assert training.partitions_for(60_000_000) == 30


def test_large_folds_are_fitted_one_after_another():
    assert modeling.folds_at_once(10_000, 5) == 5 and modeling.folds_at_once(10_000, 3) == 3
    assert modeling.folds_at_once(1_000_000, 5) == 1


def test_order_of_rows_and_node_cache_leave_a_forest_repeatable(spark, d):
    rows = training.with_weights(modeling.delay_features(spark, d), training.class_weights(modeling.delay_features(spark, d)))
    near = training.spread(rows, count=900_000, near=feat.DELAY_FEATURES)
    assert near.rdd.getNumPartitions() == 18 and near.count() == rows.count()
    again = training.spread(rows.repartition(3), count=900_000, near=feat.DELAY_FEATURES)
    assert [r.order_id for r in near.select("order_id").collect()] == [r.order_id for r in again.select("order_id").collect()]


def test_combined_shapley_values_equal_those_of_single_rows():
    """A forest of two trees made up for the test; eight combinations of two halves, one of them twice."""
    columns = ["treeID", "id", "left", "right", "feature", "threshold", "stats"]
    nodes = pd.DataFrame([(0, 0, 1, 2, 0, 5.0, [60.0, 40.0]), (0, 1, 3, 4, 1, 2.0, [40.0, 10.0]), (0, 2, -1, -1, -1, 0.0, [20.0, 30.0]),
                          (0, 3, -1, -1, -1, 0.0, [10.0, 9.0]), (0, 4, -1, -1, -1, 0.0, [30.0, 1.0]), (1, 0, 1, 2, 2, 1.0, [50.0, 50.0]),
                          (1, 1, -1, -1, -1, 0.0, [10.0, 35.0]), (1, 2, 3, 4, 0, 3.0, [40.0, 15.0]), (1, 3, -1, -1, -1, 0.0, [5.0, 10.0]),
                          (1, 4, -1, -1, -1, 0.0, [35.0, 5.0])], columns=columns)
    forest = treeshap.forest_from_nodes(nodes, 3)
    x = np.array([(a, b, c) for a in (2, 4, 6, 7) for b in (1, 3) for c in (0, 9)][::2] + [(2, 1, 0)], dtype=float)
    values = treeshap.shap_of_combinations(forest, x, [1])
    assert np.allclose(values, treeshap.shap_matrix(forest, x), atol=1e-14)
    assert np.allclose(values.sum(axis=1) + forest.base_value, treeshap.predict(forest, x), atol=1e-14)
    cells = np.column_stack([np.searchsorted(ends, x[:, i]) for i, ends in enumerate(forest.thresholds)])
    assert np.allclose(treeshap.shap_of_cells(forest, cells, [1]), values, atol=1e-14)
