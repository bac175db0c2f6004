"""Toxicity scores from a factorization machine over hashed terms.

Each distinct word of a text, and the first five bytes of a longer word, is a
feature; the beginnings cover the forms of a word that the labels never showed. Besides a weight per word the model
learns a short vector per word; the products of these vectors score pairs of
words that are harmful only together, which a sum of single weights misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.language import held_out
from supplyscope.llm.spans import byte_table, lower_ascii, span_hashes, sums_by_text, text_slices, word_spans
from supplyscope.session import ship_package

WORD = byte_table(r"[0-9A-Za-z\x80-\xff]")
THRESHOLD = 0.3
BEGINNING = 5


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 32-bit hash of each distinct word or word beginning of each text, ordered by text."""
    starts, ends, words = word_spans(WORD[data], offsets)
    long = ends - starts > BEGINNING
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(words))
    text = np.concatenate([text, text[long]])
    starts, ends = np.concatenate([starts, starts[long]]), np.concatenate([ends, starts[long] + BEGINNING])
    hashes = span_hashes(lower_ascii(data), starts, ends) >> np.uint64(32)
    both = np.unique(text << np.uint64(32) | hashes)
    return (both >> np.uint64(32)).astype(np.int64), both & np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class FactorizationMachine:
    """``weights`` and ``factors`` of the hashes in ``known`` (sorted); other words add nothing."""

    known: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, hashes = terms(data, offsets)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        seen = self.known[at] == hashes
        text, at = text[seen], at[seen]
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        logits = self.bias + sums_by_text(self.weights[at], bounds)
        logits += _pairs(self.factors[at], bounds)[0]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _pairs(factors: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the products of all pairs of rows of each text, and the sum of its rows."""
    total = sums_by_text(factors, bounds)
    return (total ** 2 - sums_by_text(factors ** 2, bounds)).sum(axis=1) / 2, total


def train(texts: pa.Array, labels: np.ndarray, share: float, factors: int = 4, epochs: int = 15, rate: float = 0.1,
          decay: float = 2e-4, least_texts: int = 3) -> FactorizationMachine:
    """Fit by stochastic gradient descent with a step size per feature.

    Words in fewer than ``least_texts`` texts are left out. ``share`` is the
    share of label 1 outside the sample; it sets the bias.
    """
    number, found = 0, []
    for rows, data, offsets in text_slices(iter([pa.record_batch([texts], ["text"])])):
        text, hashes = terms(data, offsets)
        found.append((text + number, hashes))
        number += len(rows)
    text, hashes = (np.concatenate(column) for column in zip(*found))
    known, at, count = np.unique(hashes, return_inverse=True, return_counts=True)
    use = count >= least_texts
    place = np.cumsum(use) - 1
    text, at, known = text[use[at]], place[at[use[at]]], known[use]
    if not len(known):
        known, at, text = np.zeros(1, np.uint64), at[:0], text[:0]
    bounds = np.searchsorted(text, np.arange(len(labels) + 1))
    rng = np.random.default_rng(3)
    w, v = np.zeros(len(known)), rng.normal(0, 0.02, (len(known), factors))
    w_sum, v_sum, bias = np.full(len(known), 1e-3), np.full((len(known), factors), 1e-3), 0.0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for part in np.array_split(order, max(1, len(order) // 128)):
            sizes = bounds[part + 1] - bounds[part]
            ends = np.cumsum(sizes)
            local = np.concatenate([[0], ends])
            features = at[np.repeat(bounds[part] - local[:-1], sizes) + np.arange(ends[-1])]
            pair, total = _pairs(v[features], local)
            logits = bias + sums_by_text(w[features], local) + pair
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[part]) / len(part)
            bias -= 2 * rate * error.sum()
            slot, inverse = np.unique(features, return_inverse=True)
            per_word = np.repeat(error, sizes)
            gradient = np.bincount(inverse, per_word, len(slot)) + decay * w[slot]
            w_sum[slot] += gradient ** 2
            w[slot] -= rate * gradient / np.sqrt(w_sum[slot])
            pull = per_word[:, None] * (np.repeat(total, sizes, axis=0) - v[features])
            for k in range(factors):
                gradient = np.bincount(inverse, pull[:, k], len(slot)) + decay * v[slot, k]
                v_sum[slot, k] += gradient ** 2
                v[slot, k] -= 0.3 * rate * gradient / np.sqrt(v_sum[slot, k])
    mean = np.clip(labels.mean(), 1e-4, 1 - 1e-4)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    bias += np.log(share / (1 - share)) - np.log(mean / (1 - mean))
    return FactorizationMachine(known, w.astype(np.float32), v.astype(np.float32), float(bias))


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = 5000) -> FactorizationMachine:
    """Fit on a random sample of about ``rows_per_label`` labelled documents of each class.

    Labels other than 0 and 1 and documents without a text are left out. The
    sample of ids is drawn first, so only its texts are moved.
    """
    labels = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return FactorizationMachine(np.zeros(1, np.uint64), np.zeros(1, np.float32), np.zeros((1, 1), np.float32),
                                    5.0 if counts.get(1) else -5.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    limit = F.when(F.col("toxic") == 1, rows_per_label / counts[1]).otherwise(rows_per_label / counts[0])
    chosen = F.broadcast(labels.filter(draw < limit))
    sample = docs.filter("text is not null").select("doc_id", "text").join(chosen, "doc_id").toArrow()
    sample = sample.sort_by("doc_id").combine_chunks()
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (score of 0.3 or more) for each row of ``doc_id, held_out, text``.

    A null or empty text has no words and gets the model's base rate.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            score = shared.value.scores(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        predict, "doc_id long, held_out boolean, score double, predicted int")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs, labels.filter(~held_out(2, 4)))
    return score_toxicity(docs.withColumn("held_out", held_out(2, 4)), model)
