"""A random forest grown with one Spark job for each level of its trees.

Features are cut into bins and the rows packed into blocks of small integers, a few bytes for each row.
In a level's job every task counts its blocks' rows by tree, node, bin and label; the counts are added up per
tree, and the tree's best splits are found where they were added up. Only splits reach the driver, at most one per node.
A row's place in a tree and how often the tree has drawn it are found anew in each job, the latter from a
random sequence of the tree and block, so nothing is kept for each pair of a row and a tree.

The result is an MLlib model: it is saved, loaded and applied as any other.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.session import checkpointed, output_path, ship_package

# Rows whose values the bins are cut at: all up to this number, else a random sample of about as many.
EDGE_ROWS = 100_000
# Rows counted at a time, few enough to stay in the processor's cache.
BLOCK_ROWS = 1 << 15
LABELS = 2
# A split that no row's code exceeds sends all rows left: it stands for nodes that are not split.
NO_SPLIT = 255


class Splits(NamedTuple):
    """Splits of all trees, node by node in level order: node ``i`` of a level has the nodes ``2i`` and ``2i + 1`` below it."""

    feature: np.ndarray  # (trees, nodes)
    code: np.ndarray     # (trees, nodes) largest code that goes left


def draws_of_16_bits() -> np.ndarray:
    """How often a row is drawn with replacement from many (Poisson with mean 1), for each 16-bit random number."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(upto, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


DRAWS = draws_of_16_bits()


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` thresholds between distinct values that cut them into parts of like size."""
    distinct = np.unique(values)
    last = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        wanted = np.quantile(values, np.arange(1, bins) / bins, method="inverted_cdf")
        last = np.unique(np.searchsorted(distinct, wanted))
        last = last[last < len(distinct) - 1]
    return (distinct[last] + distinct[last + 1]) / 2


def values_to_cut(rows: DataFrame, features: list[str], count: int, seed: int) -> pd.DataFrame:
    """The features of all ``count`` rows, or of a random sample of about ``EDGE_ROWS``."""
    values = rows.select(*[F.col(c).cast("double").alias(c) for c in features])
    return (values if count <= EDGE_ROWS else values.sample(EDGE_ROWS / count, seed)).toPandas()


def packed(rows: DataFrame, features: list[str], label: str, edges: list[np.ndarray]) -> DataFrame:
    """Blocks of rows: a byte for each feature and row that holds twice the value's bin, plus the label."""
    def run(batches):
        codes = [np.zeros((len(features), 0), dtype=np.uint8)]
        for pdf in batches:
            late = pdf[label].to_numpy().astype(np.uint8)
            codes.append(np.stack([(np.searchsorted(e, pdf[name].to_numpy()) * LABELS).astype(np.uint8) + late
                                   for name, e in zip(features, edges)]))
        codes, part = np.concatenate(codes, axis=1), TaskContext.get().partitionId()
        starts = range(0, codes.shape[1], BLOCK_ROWS)
        parts = [codes[:, s:s + BLOCK_ROWS] for s in starts]
        yield pd.DataFrame({"part": part, "block": range(len(parts)), "rows": [p.shape[1] for p in parts],
                            "codes": [p.tobytes() for p in parts]})

    return rows.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("int").alias(label)).mapInPandas(
        run, "part int, block int, rows int, codes binary")


def count_block(codes: np.ndarray, draws: np.ndarray, feature: np.ndarray, code: np.ndarray, tried: np.ndarray,
                width: int) -> np.ndarray:
    """Rows of a block that a tree has drawn, by tried feature, node of the level being grown, and code.

    ``feature`` and ``code`` are the tree's splits above that level, ``tried`` (nodes, k) the features to try there.
    """
    n, flat = codes.shape[1], codes.ravel()
    drawn = np.flatnonzero(draws)
    times = draws[drawn].astype(float)
    node, start = np.zeros(len(drawn), dtype=np.int64), feature.astype(np.int64) * n
    above = 0
    while above < len(feature):
        here = slice(above, 2 * above + 1)
        right = flat.take(start[here].take(node) + drawn) > code[here].take(node)
        node = 2 * node + right
        above = 2 * above + 1
    return np.stack([np.bincount(node * width + flat.take((tried[:, k] * n).take(node) + drawn), weights=times,
                                 minlength=len(tried) * width) for k in range(tried.shape[1])])


def level_counts(blocks: DataFrame, splits: Splits, tried: np.ndarray, width: int, seed: int) -> DataFrame:
    """``tree, counts``: what each task counted for each tree on the level below ``splits``."""
    trees, nodes, k = tried.shape

    def run(batches):
        counts = np.zeros((trees, k, nodes * width))
        for pdf in batches:
            for part, block, rows, codes in pdf.itertuples(index=False):
                codes = np.frombuffer(codes, dtype=np.uint8).reshape(-1, rows)
                for t in range(trees):
                    random = np.random.Generator(np.random.SFC64([seed, t, part, block]))
                    draws = DRAWS[random.integers(0, 1 << 16, rows, dtype=np.uint16)]
                    counts[t] += count_block(codes, draws, splits.feature[t], splits.code[t], tried[t], width)
        yield pd.DataFrame({"tree": range(trees), "counts": [c.astype(np.int64).tobytes() for c in counts]})

    return blocks.mapInPandas(run, "tree int, counts binary")


def gini(counts: np.ndarray) -> np.ndarray:
    """Gini impurity of weighted label counts (last axis), 0 where there are none."""
    total = np.maximum(counts.sum(axis=-1, keepdims=True), np.finfo(float).tiny)
    return 1.0 - ((counts / total) ** 2).sum(axis=-1)


def best_splits(counts: np.ndarray, weights: np.ndarray, min_rows: int) -> tuple[np.ndarray, ...]:
    """Per node the tried feature, bin and gain of its best split, and the label counts on either side.

    ``counts`` is (tried features, nodes, bins, labels). The gain is 0 where no split leaves ``min_rows`` on both sides.
    """
    left = counts.cumsum(axis=2)
    whole = left[:, :, -1:]
    right = whole - left
    share = (left * weights).sum(axis=-1) / np.maximum((whole * weights).sum(axis=-1), np.finfo(float).tiny)
    gain = gini(whole * weights) - share * gini(left * weights) - (1.0 - share) * gini(right * weights)
    gain = np.where((left.sum(axis=-1) >= min_rows) & (right.sum(axis=-1) >= min_rows), gain, 0.0)
    by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    best, node = by_node.argmax(axis=1), np.arange(len(by_node))
    k, cut = np.divmod(best, gain.shape[2])
    return k, cut, by_node[node, best], left[k, node, cut], right[k, node, cut]


def level_splits(counts: DataFrame, tried: np.ndarray, bins: int, weights: np.ndarray, min_rows: int) -> pd.DataFrame:
    """The best split of each node of a level that has one, and in any case of a root."""
    nodes = tried.shape[1]

    def run(key, pdf):
        added = sum(np.frombuffer(c, dtype=np.int64) for c in pdf["counts"]).reshape(-1, nodes, bins, LABELS)
        k, cut, gain, left, right = best_splits(added, weights, min_rows)
        found = pd.DataFrame({"tree": key[0], "node": np.arange(nodes), "feature": tried[key[0], np.arange(nodes), k], "cut": cut,
                              "gain": gain, "left0": left[:, 0], "left1": left[:, 1], "right0": right[:, 0], "right1": right[:, 1]})
        return found if nodes == 1 else found[found["gain"] > 0]

    return counts.groupBy("tree").applyInPandas(run, "tree int, node int, feature int, cut int, gain double, "
                                                "left0 long, left1 long, right0 long, right1 long").toPandas()


def grow(blocks: DataFrame, n_features: int, weights: np.ndarray, trees: int, depth: int, tries: int, bins: int, min_rows: int,
         seed: int) -> tuple[Splits, np.ndarray, np.ndarray]:
    """Splits, their gains (trees, nodes), and the label counts (trees, nodes and leaves, labels) of a forest."""
    inner = (1 << depth) - 1
    splits = Splits(np.zeros((trees, inner), dtype=np.uint8), np.full((trees, inner), NO_SPLIT, dtype=np.uint8))
    gains, counts = np.zeros((trees, inner)), np.zeros((trees, 2 * inner + 1, LABELS))
    tried = np.random.default_rng(seed).random((trees, inner, n_features)).argsort(axis=2)[:, :, :tries]
    for level in range(depth):
        first = (1 << level) - 1
        here = tried[:, first:2 * first + 1]
        above = Splits(splits.feature[:, :first], splits.code[:, :first])
        found = level_splits(level_counts(blocks, above, here, bins * LABELS, seed), here, bins, weights, min_rows)
        t, i = found["tree"].to_numpy(), found["node"].to_numpy() + first
        left, right = found[["left0", "left1"]].to_numpy(), found[["right0", "right1"]].to_numpy()
        if level == 0:
            counts[t, i] = left + right
        # Rows of a node that is not split are counted further down on its left, where they are no node of the tree.
        split = (found["gain"].to_numpy() > 0) & ((i == 0) | (splits.code[t, (i - 1) // 2] != NO_SPLIT))
        t, i, found = t[split], i[split], found[split]
        splits.feature[t, i], splits.code[t, i], gains[t, i] = found["feature"], found["cut"] * LABELS + 1, found["gain"]
        counts[t, 2 * i + 1], counts[t, 2 * i + 2] = left[split], right[split]
    return splits, gains, counts


def prune(splits: Splits, late: np.ndarray) -> None:
    """Undo splits between two leaves that predict the same label, from the lowest level up."""
    inner = splits.code.shape[1]
    split = np.zeros_like(late)
    split[:, :inner] = splits.code != NO_SPLIT
    for i in range(inner - 1, -1, -1):
        left, right = 2 * i + 1, 2 * i + 2
        split[:, i] &= split[:, left] | split[:, right] | (late[:, left] != late[:, right])
    splits.code[~split[:, :inner]] = NO_SPLIT


def nodes_of_tree(tree: int, splits: list[tuple[int, float] | None], gains: np.ndarray,
                  about: Callable[[int], tuple[float, float, list[float], int]]) -> list[tuple]:
    """A tree's nodes as MLlib saves them, numbered from the root down, left before right.

    ``splits`` has the feature and threshold of each inner node in level order, ``about`` gives a node's prediction,
    impurity, label statistics and number of rows.
    """
    rows, waiting = [], [(0, None, None)]
    while waiting:
        i, parent, side = waiting.pop()
        number = len(rows)
        if parent is not None:
            rows[parent][side] = number
        split, gain = (-1, [], -1), -1.0
        if i < len(splits) and splits[i]:
            feature, threshold = splits[i]
            split, gain = (feature, [threshold], -1), float(gains[i])
            waiting += [(2 * i + 2, number, 7), (2 * i + 1, number, 6)]
        rows.append([number, *about(i), gain, -1, -1, split])
    return [(tree, tuple(row)) for row in rows]


def node_rows(tree: int, splits: Splits, gains: np.ndarray, counts: np.ndarray, weights: np.ndarray,
              edges: list[np.ndarray]) -> list[tuple]:
    """A tree's nodes as MLlib saves them."""
    weighted = counts[tree] * weights
    late, impurity = weighted[:, 1] > weighted[:, 0], gini(weighted)
    found = [None if code == NO_SPLIT else (int(feature), float(edges[feature][code // LABELS]))
             for feature, code in zip(splits.feature[tree], splits.code[tree])]
    return nodes_of_tree(tree, found, gains[tree], lambda i: (float(late[i]), float(impurity[i]), weighted[i].tolist(),
                                                              int(counts[tree, i].sum())))


def with_nodes(spark: SparkSession, pipeline: Pipeline, features: list[str], nodes: list[tuple]) -> PipelineModel:
    """The pipeline fitted to two rows for its settings, with ``nodes`` in place of the trees that these gave."""
    forest = pipeline.getStages()[-1]
    two = spark.createDataFrame([(*[float(i)] * len(features), float(i), 1.0) for i in range(LABELS)],
                                [*features, forest.getLabelCol(), forest.getWeightCol()])
    model = pipeline.fit(two)
    path = output_path(spark, "forests", uuid.uuid4().hex)
    model.write().save(path)
    data = f"{path}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}/data"
    schema = spark.read.parquet(data).schema
    spark.createDataFrame(nodes, schema).write.mode("overwrite").parquet(data)
    return PipelineModel.load(path)


def fit(pipeline: Pipeline, rows: DataFrame, features: list[str]) -> PipelineModel:
    """Fit a pipeline that ends in a random forest classifier of two labels.

    All rows of a label share their weight. The same rows in the same partitions and order give the same forest.
    """
    spark, forest = rows.sparkSession, pipeline.getStages()[-1]
    ship_package(spark)
    label, weight, bins, seed = forest.getLabelCol(), forest.getWeightCol(), forest.getMaxBins(), forest.getSeed()
    if bins * LABELS > NO_SPLIT:
        raise ValueError(f"at most {NO_SPLIT // LABELS} bins fit into a byte beside the label")
    found = rows.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count("*").alias("n"), F.min(weight).alias("low"), F.max(weight).alias("high")).collect()
    if not found or any(r.low != r.high for r in found):
        raise ValueError("a forest needs rows, and one weight for all rows of a label")
    weights = np.zeros(LABELS)
    for r in found:
        weights[r.label] = r.low
    values = values_to_cut(rows, features, sum(r.n for r in found), seed)
    edges = [bin_edges(values[c].to_numpy(), bins) for c in features]
    blocks = checkpointed(packed(rows, features, label, edges))
    splits, gains, counts = grow(blocks, len(features), weights, forest.getNumTrees(), forest.getMaxDepth(),
                                 int(forest.getFeatureSubsetStrategy()), bins, forest.getMinInstancesPerNode(), seed)
    weighted = counts * weights
    prune(splits, weighted[:, :, 1] > weighted[:, :, 0])
    nodes = [row for t in range(len(gains)) for row in node_rows(t, splits, gains, counts, weights, edges)]
    return with_nodes(spark, pipeline, features, nodes)
