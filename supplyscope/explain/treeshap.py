"""Path-dependent tree Shapley values for an MLlib random forest classifier.

For one tree, the expected output when only the features in S are known is
a sum over leaves: each leaf's class-1 share times, for every feature j on
its path, either o_j (1 if x meets all of the path's conditions on j, else
0) when j is in S, or z_j (the share of training weight that follows the
path's branches on j) when it is not. Each leaf term is thus a product game
over its path features, whose Shapley value for feature i is

    phi_i = (o_i - z_i) * integral_0^1 prod_{j != i} (t o_j + (1 - t) z_j) dt.

The integrand is a polynomial of degree below the number of model features
(eight), so a four-point Gauss-Legendre rule on [0, 1] is exact. Features off
a leaf's path have o = z = 1 and drop out. The forest's probability is the
mean of its trees' leaf shares, so its Shapley values are the means of the
trees' values.

The forest is read from its saved MLlib files (model parameters, bounded by
trees x nodes), turned into per-leaf arrays on the driver and broadcast; the
rows are explained in parallel with ``mapInPandas``. Rows are first reduced
to distinct "cells" (for each feature, the interval between the forest's
thresholds that holds the value), since rows in the same cell get identical
values; the work then grows with the number of distinct cells, not rows. Cells
that share their supplier's features are explained together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.session import ship_package

# Four-point Gauss-Legendre nodes and weights, mapped to [0, 1].
_GL_X, _GL_W = np.polynomial.legendre.leggauss(4)
GL_NODES = (_GL_X + 1.0) / 2.0
GL_WEIGHTS = _GL_W / 2.0

# Leaves combined at a time, which bounds the memory of a task.
LEAVES_AT_ONCE = 1_000
# Combinations per row up to which computing all of them is cheaper than explaining each row by itself.
MOST_COMBINATIONS = 8


@dataclass
class Forest:
    """Per-leaf arrays of a forest over ``n_features`` continuous features."""

    n_features: int
    n_trees: int
    tree_of_leaf: np.ndarray  # (L,) tree index of each leaf
    value: np.ndarray         # (L,) class-1 share of the leaf
    lo: np.ndarray            # (L, M) x must be > lo on the path
    hi: np.ndarray            # (L, M) x must be <= hi on the path
    z: np.ndarray             # (L, M) share of weight following the path, 1 off the path
    thresholds: list          # per feature, sorted distinct split thresholds

    @property
    def base_value(self) -> float:
        return float((self.value * self.z.prod(axis=1)).sum() / self.n_trees)


def forest_from_nodes(nodes: pd.DataFrame, n_features: int) -> Forest:
    """Build leaf arrays from node rows (treeID, id, left, right, feature, threshold, stats)."""
    tree_of_leaf, value, lo_rows, hi_rows, z_rows = [], [], [], [], []
    thresholds = [set() for _ in range(n_features)]
    n_trees = 0
    for tree_id, tree in nodes.groupby("treeID", sort=True):
        n_trees += 1
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}
        children = {int(c) for r in by_id.values() for c in (r.left, r.right) if c >= 0}
        root = next(i for i in by_id if i not in children)
        stack = [(root, np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features))]
        while stack:
            nid, lo, hi, z = stack.pop()
            node = by_id[nid]
            cover = float(np.sum(node.stats))
            if node.left < 0:
                tree_of_leaf.append(tree_id)
                value.append(float(node.stats[1]) / cover if cover > 0 and len(node.stats) > 1 else 0.0)
                lo_rows.append(lo)
                hi_rows.append(hi)
                z_rows.append(z)
                continue
            f, thr = int(node.feature), float(node.threshold)
            thresholds[f].add(thr)
            for child, go_left in ((int(node.left), True), (int(node.right), False)):
                share = float(np.sum(by_id[child].stats)) / cover
                clo, chi, cz = lo.copy(), hi.copy(), z.copy()
                if go_left:
                    chi[f] = min(chi[f], thr)
                else:
                    clo[f] = max(clo[f], thr)
                cz[f] *= share
                stack.append((child, clo, chi, cz))
    return Forest(n_features, n_trees, np.asarray(tree_of_leaf), np.asarray(value), np.vstack(lo_rows),
                  np.vstack(hi_rows), np.vstack(z_rows), [sorted(t) for t in thresholds])


def read_forest(spark: SparkSession, forest_path: str, n_features: int) -> Forest:
    """Read a saved ``RandomForestClassificationModel`` (its ``data`` folder) into leaf arrays."""
    data = spark.read.parquet(forest_path.rstrip("/") + "/data")
    nodes = data.select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.impurityStats").alias("stats")).toPandas()
    return forest_from_nodes(nodes, n_features)


def split_values(spark: SparkSession, forest_path: str, feature: int) -> list[float]:
    """Thresholds a saved forest has for one feature, in order; at most one per bin of the feature."""
    splits = spark.read.parquet(forest_path.rstrip("/") + "/data").filter(
        (F.col("nodeData.leftChild") >= 0) & (F.col("nodeData.split.featureIndex") == feature))
    found = splits.select(F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0)).distinct().collect()
    return sorted(float(r[0]) for r in found)


def met_conditions(forest: Forest, x: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """For each row and leaf a number whose bit j tells whether the row meets the path's conditions on feature j."""
    met = np.zeros((len(x), len(leaves)), dtype=np.min_scalar_type((1 << forest.n_features) - 1))
    for j, thresholds in enumerate(forest.thresholds):
        # All values of one interval between thresholds meet the same conditions, as its upper end does.
        upper = np.append(thresholds, np.inf)[:, None]
        inside = (upper > forest.lo[leaves, j]) & (upper <= forest.hi[leaves, j])
        met += (inside.astype(met.dtype) << met.dtype.type(j))[np.searchsorted(thresholds, x[:, j])]
    return met


def leaf_contributions(met: np.ndarray, z: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Shapley values (leaf terms x features) of leaves with branch shares ``z``, given the conditions met."""
    o = (met[:, None] >> np.arange(z.shape[1])) & 1
    integral = np.zeros_like(z)
    for node, weight in zip(GL_NODES, GL_WEIGHTS):
        f = node * o + (1.0 - node) * z
        integral += weight * f.prod(axis=1, keepdims=True) / f
    return (o - z) * integral * value[:, None]


def shap_matrix(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Shapley values (rows x features) of the forest's class-1 probability.

    A leaf's term depends only on which of its conditions a row meets, so it
    is computed once per leaf and set of met conditions that occurs among the
    rows, and looked up for each row. One tree's terms are held at a time.
    """
    x = np.asarray(x, dtype=float)
    out = np.zeros_like(x)
    for t in np.unique(forest.tree_of_leaf):
        leaves = np.flatnonzero(forest.tree_of_leaf == t)
        term = met_conditions(forest, x, leaves) + (np.arange(len(leaves)) << forest.n_features)
        occurs = np.zeros(len(leaves) << forest.n_features, dtype=bool)
        occurs[term] = True
        terms = np.flatnonzero(occurs)
        leaf = leaves[terms >> forest.n_features]
        table = leaf_contributions(terms & ((1 << forest.n_features) - 1), forest.z[leaf], forest.value[leaf])
        row_of = np.cumsum(occurs) - 1
        out += table[row_of[term]].sum(axis=1)
    return out / forest.n_trees


def _half(forest: Forest, x: np.ndarray, features: list[int], leaves: slice) -> tuple[np.ndarray, list[np.ndarray]]:
    """The integrand's factors of some features, and per feature the same with ``o - z`` in place of its own factor.

    Each array has a row per row of ``x`` and a column per integration node and leaf.
    """
    o = [((x[:, i, None] > forest.lo[leaves, i]) & (x[:, i, None] <= forest.hi[leaves, i])).astype(float) for i in features]
    z = [forest.z[leaves, i] for i in features]
    factors = [np.hstack([node * oi + (1.0 - node) * zi for node in GL_NODES]) for oi, zi in zip(o, z)]
    whole = np.prod(factors, axis=0)
    return whole, [np.tile(oi - zi, len(GL_NODES)) * (whole / f) for oi, zi, f in zip(o, z, factors)]


def shap_of_combinations(forest: Forest, x: np.ndarray, apart: list[int]) -> np.ndarray:
    """``shap_matrix`` of rows in which the same values of the features ``apart`` meet the same values of the others.

    A leaf's integrand is a product over the features, so the part of either half is computed once per
    distinct half, and matrix products over the leaves combine them. Where few combinations occur
    among the rows, each row is explained by itself.
    """
    x = np.asarray(x, dtype=float)
    rest = [i for i in range(forest.n_features) if i not in apart]
    (_, first_a, of_a), (_, first_b, of_b) = (np.unique(x[:, half], axis=0, return_index=True, return_inverse=True)
                                              for half in (rest, apart))
    if len(first_a) * len(first_b) > MOST_COMBINATIONS * len(x):
        return shap_matrix(forest, x)
    table = np.zeros((forest.n_features, len(first_a), len(first_b)))
    for start in range(0, len(forest.value), LEAVES_AT_ONCE):
        leaves = slice(start, start + LEAVES_AT_ONCE)
        a, own_a = _half(forest, x[first_a], rest, leaves)
        b, own_b = _half(forest, x[first_b], apart, leaves)
        weight = np.outer(GL_WEIGHTS, forest.value[leaves]).ravel()
        weighted = (b * weight).T
        for i, own in zip(rest, own_a):
            table[i] += own @ weighted
        for i, own in zip(apart, own_b):
            table[i] += a @ (own * weight).T
    return table[:, of_a.ravel(), of_b.ravel()].T / forest.n_trees


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """The forest's class-1 probability, from the same leaf arrays."""
    x = np.asarray(x, dtype=float)
    inside = ((x[:, None, :] > forest.lo[None]) & (x[:, None, :] <= forest.hi[None])).all(axis=2)
    return (inside * forest.value[None]).sum(axis=1) / forest.n_trees


def _below(value):
    return lambda t: t < value


def cell_columns(forest: Forest, features: list[str]) -> list:
    """Per feature, the index of the threshold interval holding the value (thresholds are model parameters)."""
    cols = []
    for name, thr in zip(features, forest.thresholds):
        arr = F.array(*[F.lit(float(t)) for t in thr]) if thr else F.array().cast("array<double>")
        value = F.col(name).cast("double")
        cols.append(F.size(F.filter(arr, _below(value))).alias(f"_cell_{name}"))
    return cols


def shap_of_cells(forest: Forest, cells: np.ndarray, apart: list[int]) -> np.ndarray:
    """Shapley values of every row of cells, each represented by the upper ends of its intervals."""
    x = np.column_stack([np.append(ends, np.inf)[cells[:, i]] for i, ends in enumerate(forest.thresholds)])
    return shap_of_combinations(forest, x, apart) if apart else shap_matrix(forest, x)


def explain(df: DataFrame, forest: Forest, features: list[str], key: str,
            batch_rows: int = 10_000, apart: list[str] | None = None) -> DataFrame:
    """Long table (key, feature, position, feature_value, shap_value, base_value) for every row of ``df``.

    ``apart`` names features that vary independently of the others, such as those of an order beside its
    supplier's: rows alike in the others are then explained together, which takes less time.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(forest)
    cells = [f"_cell_{c}" for c in features]
    keyed = df.select(key, *[F.col(c).cast("double").alias(c) for c in features], *cell_columns(forest, features))
    together = [cell for cell, name in zip(cells, features) if name not in (apart or [])]
    separate = [i for i, name in enumerate(features) if name in (apart or [])]
    # Each distinct cell is explained once. The cell table is
    # small in bytes but heavy in compute, so it is spread over all cores
    # instead of letting adaptive execution coalesce it into a few tasks.
    reps = (keyed.select(*cells).distinct()
            .repartition(2 * spark.sparkContext.defaultParallelism, *together).sortWithinPartitions(*together))
    out_schema = ", ".join([f"{c} int" for c in cells] + [f"_phi{i} double" for i in range(len(features))])

    def run(batches):
        fr = bc.value
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows]
                phi = shap_of_cells(fr, part[cells].to_numpy(), separate)
                res = part[cells].copy()
                for i in range(len(features)):
                    res[f"_phi{i}"] = phi[:, i]
                yield res

    values = reps.mapInPandas(run, out_schema)
    joined = keyed.join(values, cells, "inner")
    base = forest.base_value
    return joined.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(c).alias("feature_value"),
                 F.col(f"_phi{i}").alias("shap_value"), F.lit(base).alias("base_value"))
        for i, c in enumerate(features)])))
