"""The forest's growth: bins, counts, splits and the model that comes of them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyscope.explain import treeshap
from supplyscope.models import forest, training
from supplyscope.models.features import DELAY_FEATURES


def test_bins_are_cut_between_distinct_values():
    assert forest.bin_edges(np.array([3.0, 1.0, 1.0, 2.0]), 32).tolist() == [1.5, 2.5]
    assert forest.bin_edges(np.array([7.0, 7.0]), 32).tolist() == []
    edges = forest.bin_edges(np.arange(3200.0), 32)
    assert len(edges) == 31 and set(np.bincount(np.searchsorted(edges, np.arange(3200.0)))) == {100}


def test_rows_are_counted_where_the_splits_above_send_them():
    codes = np.array([[0, 3, 5, 7], [1, 2, 1, 4]], dtype=np.uint8)
    feature, code = np.array([0], dtype=np.uint8), np.array([3], dtype=np.uint8)
    counts = forest.count_block(codes, np.array([1, 2, 0, 3], dtype=np.uint8), feature, code, np.array([[1], [0]]), 8).reshape(2, 8)
    assert {(n, c): v for (n, c), v in np.ndenumerate(counts) if v} == {(0, 1): 1, (0, 2): 2, (1, 7): 3}


def test_best_split_equals_trying_every_one():
    counts = np.random.default_rng(3).integers(0, 9, (2, 5, 6, 2))
    counts[1] = counts[0][:, ::-1]
    weights = np.array([0.7, 2.1])
    k, cut, gain, left, right = forest.best_splits(counts, weights, 5)

    def impurity(c):
        w = c * weights
        return w.sum() * (1 - ((w / w.sum()) ** 2).sum())

    for node in range(5):
        tries = {}
        for j in range(2):
            for b in range(5):
                low, high = counts[j, node, :b + 1].sum(axis=0), counts[j, node, b + 1:].sum(axis=0)
                if min(low.sum(), high.sum()) >= 5:
                    whole = low + high
                    tries[j, b] = (impurity(whole) - impurity(low) - impurity(high)) / (whole * weights).sum()
        assert gain[node] == pytest.approx(max(tries.values())) == pytest.approx(tries[k[node], cut[node]])
        assert (left[node] + right[node] == counts[0, node].sum(axis=0)).all()


def test_forest_finds_a_rule_and_keeps_its_limits(spark, tmp_path):
    """Made-up deliveries that are late if the supplier is far away, unless the quantity is small."""
    far, small = (F.col("id") % 100 > 60), (F.col("id") % 7 < 2)
    values = {c: (F.col("id") % (11 + i)).cast("double") for i, c in enumerate(DELAY_FEATURES)}
    values |= {"distance_km": (F.col("id") % 100).cast("double"), "quantity": (F.col("id") % 7).cast("double")}
    rows = spark.range(6000).select(F.col("id").cast("string").alias("order_id"), *[v.alias(c) for c, v in values.items()],
                                    (far & ~small).cast("int").alias("delayed"), F.lit(1.0).alias("weight"))
    model = training.fit_delay_model(rows, numTrees=30, maxDepth=6)
    scored = training.p_late(model, rows)
    assert scored.filter((F.col("p_late") > 0.5) != (F.col("delayed") == 1)).count() < 60
    path = str(tmp_path / "forest")
    model.write().save(path)
    data = f"{path}/stages/1_{model.stages[1].uid}"
    nodes = spark.read.parquet(data + "/data").select("treeID", "nodeData.*")
    assert nodes.select("treeID").distinct().count() == 30 and nodes.agg(F.min("rawCount")).first()[0] >= 5
    parts = nodes.alias("a").join(nodes.alias("b"), F.expr("a.treeID = b.treeID and b.id in (a.leftChild, a.rightChild)"))
    sums = parts.groupBy("a.treeID", "a.id").agg(F.sum("b.rawCount").alias("below"), F.first("a.rawCount").alias("n"))
    assert sums.count() > 0 and sums.filter("below != n").count() == 0
    grown = treeshap.read_forest(spark, data, len(DELAY_FEATURES))
    some = scored.limit(50).toPandas()
    assert np.allclose(treeshap.predict(grown, some[DELAY_FEATURES].to_numpy()), some["p_late"], atol=1e-12)


def test_rows_of_a_label_share_their_weight(spark):
    rows = spark.range(20).select(F.col("id").cast("string").alias("order_id"), *[F.col("id").alias(c) for c in DELAY_FEATURES],
                                  (F.col("id") % 2).alias("delayed"), (F.col("id") + 1.0).alias("weight"))
    with pytest.raises(ValueError, match="one weight"):
        training.fit_delay_model(rows, numTrees=1)
