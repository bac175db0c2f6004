"""Language identification from hashed subword embeddings.

A text is the average of the embeddings of its subwords (runs of two to four
bytes within a word and its borders), followed by a linear softmax. As both
steps are linear, a fitted model is one table with a score per subword bucket
and language, and predicting costs one lookup per subword.

The softmax is sure of itself in languages that it never saw. A further column
therefore says how usual a subword is in the learnt language that has it most, and a
text whose subwords are less usual than those of any learnt language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.spans import sums_by_text, text_slices, utf8
from supplyscope.session import ship_package

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
BORDER = 32
#: Usual subwords taken to stand in every text, so that a short one needs more strange ones to be rejected.
ASSUMED = 50


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower-case letters as they are, everything else in ASCII as a word border."""
    table = np.full(256, BORDER, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    out = table[data]
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    out[capital] += 32  # À-Þ in UTF-8
    return out


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the subword of two, three and four bytes at every byte; ``BUCKETS`` where there is none."""
    text = _letters(data).astype(np.uint32)
    border = text == BORDER
    for n in (2, 3, 4):
        if len(text) < n:
            continue
        m = len(text) - n + 1
        code = text[:m] * np.uint32(n)
        inner = np.zeros(m, bool)
        for k in range(1, n):
            code = code * np.uint32(0x01000193) ^ text[k:k + m]
            if k < n - 1:
                inner |= border[k:k + m]
        if n == 2:
            inner = border[:m] & border[1:1 + m]
        slots = np.full(len(text), BUCKETS, np.int32)
        slots[:m] = np.where(inner, BUCKETS, (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
        for k in range(1, n):
            last = offsets[1:] - k
            slots[last[last >= offsets[:-1]]] = BUCKETS
        yield slots


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has a row per subword bucket and one of zeros for "none": language scores, then usualness."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0
    usual: float = 0.0
    least_usual: float = -np.inf

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language, and how usual the subwords are on average, for each text."""
        total = np.zeros((len(offsets) - 1, len(self.languages) + 1))
        count = np.zeros(len(offsets) - 1)
        for slots in subwords(data, offsets):
            total += sums_by_text(self.table[slots], offsets)
            count += sums_by_text((slots != BUCKETS).astype(np.float32), offsets)
        logits = (total[:, :-1] / np.maximum(count, 1)[:, None] + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), (total[:, -1] + ASSUMED * self.usual) / (count + ASSUMED)


def _frequencies(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Subword buckets of each text with their shares."""
    found = []
    for i in range(len(texts)):
        data, offsets = utf8(texts.slice(i, 1))
        slots = np.concatenate([np.zeros(0, np.int32), *subwords(data, offsets)])
        slots, count = np.unique(slots[slots != BUCKETS], return_counts=True)
        found.append((slots, (count / max(count.sum(), 1)).astype(np.float32)))
    return found


def train(texts: pa.Array, labels: list[str], size: int = 12, epochs: int = 6, rate: float = 30.0,
          rejected: float = 0.0005) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent; a fifth of the rows calibrates.

    Calibration chooses the softmax temperature by likelihood, then the lowest
    accepted score so that about the share ``rejected`` of right answers is lost, and
    the least usual subwords that a text of a learnt language has.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(5)
    order = rng.permutation(len(labels))
    inputs, target = _frequencies(texts), np.searchsorted(languages, labels)
    fold = max(1, len(order) // 5)
    held, used = order[:fold], order[fold:] if len(order) > 5 else order
    embed = rng.normal(0, 0.3, (BUCKETS, size)).astype(np.float32)
    weight, bias = rng.normal(0, 0.3, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    step, steps, batch = 0, epochs * (len(used) // 32 + 1), np.zeros((32, BUCKETS), np.float32)
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), 32):
            rows = used[at:at + 32]
            batch[:] = 0
            for i, row in enumerate(rows):
                batch[i, inputs[row][0]] = inputs[row][1]
            x = batch[:len(rows)]
            mean = x @ embed
            logits = mean @ weight + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            pace = (1 - step / steps) / len(rows)
            back = error @ weight.T
            weight -= pace * mean.T @ error
            bias -= pace * 0.1 * error.sum(axis=0)
            touched = np.flatnonzero(x.any(axis=0))
            embed[touched] -= pace * rate * (x[:, touched].T @ back)
            step += 1
    table = np.zeros((BUCKETS + 1, len(languages) + 1), np.float32)
    table[:-1, :-1] = embed @ weight
    table[:-1, -1] = _usualness([inputs[row][0] for row in used], target[used], len(languages))
    return _calibrated(LanguageModel(languages, table, bias), texts.take(pa.array(held)), target[held], rejected)


def _usualness(slots: list[np.ndarray], target: np.ndarray, languages: int) -> np.ndarray:
    """Logarithm of the share of texts with a subword, in the language where that share is largest."""
    texts = np.zeros((languages, BUCKETS))
    for row, language in zip(slots, target):
        texts[language, row] += 1
    return np.log((texts + 0.5) / (np.bincount(target, minlength=languages)[:, None] + 1)).max(axis=0)


def _calibrated(model: LanguageModel, texts: pa.Array, target: np.ndarray, rejected: float) -> LanguageModel:
    if not len(texts):
        return model
    data, offsets = utf8(texts)
    rows = np.arange(len(target))
    best = min((2.0 ** k for k in range(-3, 5)),
               key=lambda t: -np.log(replace(model, temperature=t).judge(data, offsets)[0][rows, target] + 1e-12).sum())
    usual = float(np.median(model.judge(data, offsets)[1]))
    model = replace(model, temperature=best, usual=usual)
    found, known = model.judge(data, offsets)
    right = np.sort(found.max(axis=1)[found.argmax(axis=1) == target])
    least = right[int(rejected * len(right))] if len(right) else 0.0
    # The bound lies twice as far out as the strangest of the few texts that calibrate.
    return replace(model, least_score=float(min(least, 0.5)), least_usual=float(2 * known.min() - usual))


def fit(docs: DataFrame, rows_per_language: int = 1500) -> LanguageModel:
    """Fit on a random sample of about ``rows_per_language`` labelled documents of each ``lang``.

    The sample is drawn by a hash of ``doc_id``, so it does not depend on partitions.
    """
    labelled = docs.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS + 1, 2), np.float32), np.zeros(1, np.float32))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, rows_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(draw < F.try_element_at(share, "lang")).select("doc_id", "lang", "text").toArrow()
    sample = sample.sort_by("doc_id").combine_chunks()
    if not len(sample):
        raise ValueError("no labelled document was drawn; raise rows_per_language")
    return train(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``rejected`` to documents.

    A null text or one without a letter is ``und`` with score 0 and rejected, as
    is (with its best language kept) one whose score or whose subwords' usualness is
    below its calibrated bound. Predictions read the text alone.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    docs = docs.select(*names)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, " \
             "lang_pred string, score double, rejected boolean"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, offsets in text_slices(batches):
            odds, usual = known.judge(data, offsets)
            lettered = _lettered(data, offsets)
            best, score = odds.argmax(axis=1), np.where(lettered, odds.max(axis=1), 0.0)
            labels = np.where(lettered, np.array(known.languages, object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(labels, pa.string()), pa.array(score),
                 pa.array(~lettered | (score < known.least_score) | (usual < known.least_usual))], [*names, "lang_pred", "score", "rejected"])

    return docs.mapInArrow(predict, schema)


def _lettered(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter; only texts without an ASCII letter are decoded."""
    ascii_letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    found = sums_by_text(ascii_letter.astype(np.int32), offsets) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


def held_out(part: int, parts: int):
    """Whether a document is kept for testing: the checksum of its id leaves ``part``. One without an id is not."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.filter(~held_out(1, 3)).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out(1, 3).alias("held_out"), "text"), model).drop("text")
