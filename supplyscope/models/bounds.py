"""What a boosted tree ensemble answers for many combinations of inputs, or while inputs are only known to lie in a range.

A tree's answer for one half of the inputs combined with another is the leaf that both halves reach. Which leaves
a half reaches is thus found once per half, and a matrix product adds up the leaves of every combination.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Leaves(NamedTuple):
    """The leaves of all trees, tree by tree: an input ends in a leaf if ``above < input <= upto`` for each feature."""

    first: np.ndarray   # position of each tree's first leaf
    value: np.ndarray   # what the leaf adds to the answer
    above: np.ndarray   # (leaves, features)
    upto: np.ndarray    # (leaves, features)


def leaves_of(nodes: pd.DataFrame, n_features: int) -> Leaves:
    """Leaves from node rows ``tree, id, left, right, feature, threshold, value``; node 0 is each tree's root."""
    first, value, above, upto = [], [], [], []
    for _, tree in nodes.groupby("tree", sort=True):
        first.append(len(value))
        by_id = {row.id: row for row in tree.itertuples(index=False)}
        open_nodes = [(0, np.full(n_features, -np.inf), np.full(n_features, np.inf))]
        while open_nodes:
            number, low, high = open_nodes.pop()
            node = by_id[number]
            if node.left < 0:
                value.append(node.value)
                above.append(low)
                upto.append(high)
                continue
            left, right = high.copy(), low.copy()
            left[node.feature] = min(left[node.feature], node.threshold)
            right[node.feature] = max(right[node.feature], node.threshold)
            open_nodes += [(node.left, low, left), (node.right, right, high)]
    return Leaves(np.array(first), np.array(value), np.vstack(above), np.vstack(upto))


def read_leaves(spark: SparkSession, model_path: str, weights: list[float], n_features: int) -> Leaves:
    """Leaves of a saved ``GBTRegressionModel`` with these tree weights; as many as the model's settings allow."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.id", F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        F.col("nodeData.prediction").alias("value")).toPandas()
    return leaves_of(nodes.assign(value=nodes.value * np.array(weights)[nodes.tree]), n_features)


def thresholds(leaves: Leaves, feature: int) -> list[float]:
    """Values at which the answer can change with this feature, in order; at most one per bin of the feature."""
    ends = np.concatenate([leaves.above[:, feature], leaves.upto[:, feature]])
    return np.unique(ends[np.isfinite(ends)]).tolist()


def reached(leaves: Leaves, features: list[int], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether inputs between ``low`` and ``high`` (rows, features) can reach each leaf, as far as these features decide."""
    found = np.ones((len(low), len(leaves.value)), bool)
    for column, i in enumerate(features):
        found &= (high[:, column, None] > leaves.above[:, i]) & (low[:, column, None] <= leaves.upto[:, i])
    return found


def answer_range(leaves: Leaves, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest answer for each row of inputs that lie between ``low`` and ``high`` (rows, features)."""
    found = reached(leaves, list(range(low.shape[1])), low, high)
    least = np.minimum.reduceat(np.where(found, leaves.value, np.inf), leaves.first, axis=1).sum(axis=1)
    most = np.maximum.reduceat(np.where(found, leaves.value, -np.inf), leaves.first, axis=1).sum(axis=1)
    return least, most


def answers(leaves: Leaves, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Answer for every combination of the leaves reached by one half of the inputs (rows) and by the other (columns)."""
    return (left * leaves.value) @ right.T.astype(float)
