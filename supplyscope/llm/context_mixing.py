"""Language-model scores by logistic context mixing, beside a smoothed word-frequency score.

The model predicts a text bit by bit. For each of several context lengths it knows
how often a 0 and a 1 followed the last bytes and the bits of the current byte so
far. A mixer adds the log-odds of all lengths with weights that depend on the longest
context seen before; a last stage corrects the mixed probability from its own record.
Counts, weights and corrections come from the whole training corpus and are frozen for
scoring, so a text's score depends on no other scored text.

Counts are exact and stay in a distributed table of byte grams. It is dealt out by the
last three bytes of the context, so that one task holds all that followed the longer
contexts; the shorter ones have at most 2**24 grams and are shared with all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.language import held_out
from supplyscope.llm.spans import byte_table, lower_ascii, span_hashes, sums_by_text, text_slices, word_spans
from supplyscope.session import checkpointed, ship_package

SHORT, LONG = (1, 2), (3, 4)
ORDERS = SHORT + LONG
END = 255  # no byte of UTF-8
WORD = ~byte_table(r"[\x20\x09-\x0D]")
#: Words and byte grams counted more often are shared with all tasks; the threshold keeps each to this number.
SHARED = 500_000
PLACE_BITS = 20
PORTION = 50_000
#: Most Newton steps of the weights, and the smallest change that is worth another.
STEPS, LEAST_MOVE = 12, 1e-3
#: Bits that each place of the refining table counts as seen, at the mixed probability, before any other.
ASSUMED_BITS = 10


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text with the four before it as one number, then an end mark; and the texts' offsets."""
    n = len(offsets) - 1
    padded = np.insert(data, np.repeat(offsets[:-1], 4), END)
    padded = np.append(padded, np.uint8(END)).astype(np.int64)
    codes = padded[4:].copy()
    for back in range(1, 5):
        codes |= padded[4 - back:len(padded) - back] << (8 * back)
    inside = np.ones(len(codes), bool)
    starts = offsets[1:-1] + 4 * np.arange(1, n)
    for k in range(1, 4):
        inside[starts - 4 + k] = False  # a text's first mark is the end mark of the one before
    return codes[inside], offsets + np.arange(n + 1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed 64-bit hashes of the words of each text and the texts' offsets."""
    starts, ends, words = word_spans(WORD[data], offsets)
    return span_hashes(lower_ascii(data), starts, ends).view(np.int64), words


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts ``n`` of all words (``kind`` 0) and byte grams (``kind`` 1) of whole texts by their ``code``."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches):
            for kind, found in enumerate((word_hashes(data, offsets)[0], byte_grams(data, offsets)[0])):
                code, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), kind, np.int32)), pa.array(code), pa.array(n)],
                                                 ["kind", "code", "n"])

    found = docs.select("text").mapInArrow(count, "kind int, code long, n long")
    return found.groupBy("kind", "code").agg(F.sum("n").alias("n"))


@dataclass
class GramCounts:
    """How often each byte followed each context of ``order`` bytes: sorted grams and the running sum of their counts."""

    order: int
    codes: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, order: int, codes: np.ndarray, n: np.ndarray) -> GramCounts:
        codes, inverse = np.unique(codes & ((256 << 8 * order) - 1), return_inverse=True)
        return cls(order, codes, np.concatenate([[0.0], np.cumsum(np.bincount(inverse, n, len(codes)))]))

    def before(self, codes: np.ndarray) -> np.ndarray:
        """Count of all grams below each of ``codes``."""
        return self.sums[np.searchsorted(self.codes, codes)]


def bit_counts(tables: list[GramCounts], codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each bit of the grams' last byte, the highest first, with the zeros and ones counted there.

    A row of ``zeros`` or ``ones`` belongs to a table: what followed its context and the
    byte's bits so far. Grams that begin alike are neighbours, so each count is a difference
    of running sums.
    """
    def before(low: np.ndarray, step: int) -> np.ndarray:
        return np.stack([table.before(row + step) for table, row in zip(tables, low)])

    low = np.stack([codes & ((256 << 8 * table.order) - 256) for table in tables])
    start, end = before(low, 0), before(low, 256)
    for bit in range(7, -1, -1):
        one = codes >> bit & 1
        middle = before(low, 1 << bit)
        yield one, middle - start, end - middle
        low += one << bit
        start, end = np.where(one, middle, start), np.where(one, end, middle)


@dataclass
class ContextMixer:
    """Bit predictor from the zeros and ones that followed the contexts of all orders."""

    weights: np.ndarray = field(default_factory=lambda: np.full((len(ORDERS) + 1, len(ORDERS) + 1), 0.3))
    refined: np.ndarray = field(default_factory=lambda: np.tile(1 / (1 + np.exp(-np.linspace(-8, 8, 33))),
                                                                (len(ORDERS) + 1, 1)))

    def _inputs(self, zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each order, scaled by how much was seen, with a constant; and the longest order seen."""
        total = zeros + ones
        odds = np.log((ones + 0.05) / (zeros + 0.05)) * np.sqrt(total / (total + 0.5))
        seen = (total > 0) * np.arange(1, len(ORDERS) + 1)[:, None]
        return np.concatenate([odds, np.full((1, odds.shape[1]), 0.3)]), seen.max(axis=0)

    def _mix(self, inputs: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Mixed probability of a 1, the refined one, and where it stands in the refining table."""
        logit = np.clip((self.weights[gate].T * inputs).sum(axis=0), -7.99, 7.99)
        mixed = 1 / (1 + np.exp(-logit))
        place = (logit + 8) * 2
        low = place.astype(np.int64)
        part = place - low
        refined = self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part
        return mixed, (mixed + refined) / 2, low, part

    def _unseen_bits(self, tables: list[GramCounts], codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bits of counted grams with inputs and gate, as if this occurrence was not counted; nor is that of a new text."""
        for one, zeros, ones in bit_counts(tables, codes):
            yield one, *self._inputs(zeros - (1 - one), ones - one)

    def weight_sums(self, tables: list[GramCounts], codes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """For each gate the loss over ``n`` times each gram, its falling slope and its curvature in the weights."""
        size = len(ORDERS) + 1
        sums = np.zeros((size, 1 + size + size * size))
        for one, inputs, gate in self._unseen_bits(tables, codes):
            for g in range(size):
                rows = gate == g
                x, target, times = inputs[:, rows], one[rows], n[rows]
                logit = self.weights[g] @ x
                mixed = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                sums[g, 0] += times @ (np.logaddexp(0, logit) - target * logit)
                sums[g, 1:1 + size] += x @ (times * (target - mixed))
                sums[g, 1 + size:] += ((x * (times * mixed * (1 - mixed))) @ x.T).ravel()
        return sums

    def record_sums(self, tables: list[GramCounts], codes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Bits that fell on each place of the refining table, and the ones among them."""
        sums = np.zeros((2, *self.refined.shape))
        for one, inputs, gate in self._unseen_bits(tables, codes):
            _, _, low, part = self._mix(inputs, gate)
            for step, share in ((0, n * (1 - part)), (1, n * part)):
                place = gate * self.refined.shape[1] + low + step
                for row, weight in enumerate((share, share * one)):
                    sums[row] += np.bincount(place, weight, self.refined.size).reshape(self.refined.shape)
        return sums

    def log10(self, tables: list[GramCounts], codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the four before it."""
        total = np.zeros(len(codes))
        for bit, zeros, ones in bit_counts(tables, codes):
            _, one, _, _ = self._mix(*self._inputs(zeros, ones))
            total += np.log10(np.where(bit, one, 1 - one))
        return total


def by_context(grams: DataFrame) -> DataFrame:
    """Deal out byte grams so that a task has all that share the last three bytes of their context."""
    return grams.repartition(F.shiftright("code", 8).bitwiseAND(F.lit((1 << 24) - 1)))


def short_counts(grams: DataFrame) -> Broadcast:
    """Counts after the short contexts, for all tasks."""
    table = grams.groupBy(F.col("code").bitwiseAND(F.lit((1 << 24) - 1)).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    codes, n = (table[name].to_numpy() for name in ("code", "n"))
    return grams.sparkSession.sparkContext.broadcast([GramCounts.of(order, codes, n) for order in SHORT])


def _task_grams(batches: Iterator[pa.RecordBatch], short: Broadcast) -> tuple[list[GramCounts], list[np.ndarray]]:
    """Count tables of all orders for the grams of a task, and the task's columns in the order of their codes."""
    columns = [[batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)] for batch in batches]
    if not columns:
        return [], [np.zeros(0, np.int64)] * 3
    found = [np.concatenate(parts) for parts in zip(*columns)]
    order = np.argsort(found[0])
    found = [column[order] for column in found]
    return short.value + [GramCounts.of(order, *found[:2]) for order in LONG], found


def bit_sums(grams: DataFrame, short: Broadcast, sums: Callable[..., np.ndarray]) -> np.ndarray | int:
    """Total of ``sums`` over all grams, each with its count."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, (codes, n, *_) = _task_grams(batches, short)
        if len(codes):
            total = sum(sums(tables, codes[at:at + PORTION], n[at:at + PORTION]) for at in range(0, len(codes), PORTION))
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])

    rows = grams.select("code", "n").mapInArrow(add, "sums array<double>").collect()
    return sum(np.array(row.sums) for row in rows)


def fit_mixer(grams: DataFrame, short: Broadcast) -> ContextMixer:
    """Weights and refining table that fit all counted ``grams``, dealt out by context, best.

    Each gate's weights are a logistic regression, found by Newton steps that are halved
    where they make the fit worse. A slight pull to the first weights settles gates with few bits.
    """
    mixer = ContextMixer()
    size = len(mixer.weights)
    first, best, move = mixer.weights, mixer.weights.copy(), np.zeros((size, size))
    least = np.full(size, np.inf)
    for _ in range(STEPS):
        sums = bit_sums(grams, short, mixer.weight_sums)
        if np.ndim(sums) == 0:
            return mixer
        sums = sums.reshape(size, -1)
        pull = mixer.weights - first
        loss = sums[:, 0] + (pull ** 2).sum(axis=1) / 2
        for g in range(size):
            if loss[g] <= least[g]:
                least[g], best[g] = loss[g], mixer.weights[g]
                move[g] = np.linalg.solve(sums[g, 1 + size:].reshape(size, size) + np.eye(size), sums[g, 1:1 + size] - pull[g])
            else:
                move[g] /= 2
        if np.abs(move).max() < LEAST_MOVE:
            break
        mixer = ContextMixer(best + move)
    mixer = ContextMixer(best)
    seen, ones = bit_sums(grams, short, mixer.record_sums).reshape(2, *mixer.refined.shape)
    mixer.refined = (ones + ASSUMED_BITS * mixer.refined) / (seen + ASSUMED_BITS)
    return mixer


def gram_scores(grams: DataFrame, short: Broadcast, mixer: ContextMixer) -> DataFrame:
    """``code, n, score`` of the ``wanted`` ones of ``grams`` (``code, n, wanted``), dealt out by context."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, (codes, n, wanted) = _task_grams(batches, short)
        codes, n = codes[wanted.astype(bool)], n[wanted.astype(bool)]
        for at in range(0, len(codes), PORTION):
            part = codes[at:at + PORTION]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(n[at:at + PORTION]), pa.array(mixer.log10(tables, part))],
                                             ["code", "n", "score"])

    return grams.select("code", "n", "wanted").mapInArrow(score, "code long, n long, score double")


class SharedScores:
    """Scores of the frequent byte grams; the most frequent one of each place is found without a search."""

    def __init__(self, codes: np.ndarray, n: np.ndarray, scores: np.ndarray):
        self.codes, self.scores = np.append(codes, np.iinfo(np.int64).max), np.append(scores, 0.0)
        self.places = np.full(1 << PLACE_BITS, len(codes), np.int32)
        order = np.argsort(n, kind="stable")
        self.places[self._place(codes[order])] = order

    def _place(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACE_BITS)).view(np.int64)

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each gram, 0 for those not shared, and whether it is shared."""
        at = self.places[self._place(codes)]
        missed = np.flatnonzero(self.codes[at] != codes)
        at[missed] = np.searchsorted(self.codes, codes[missed])
        known = self.codes[at] == codes
        return np.where(known, self.scores[at], 0.0), known


def _shared_from(counts: DataFrame, most: int) -> int:
    """Smallest power of two such that at most ``most`` codes are counted at least so often."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    held = 0
    for row in sizes:
        held += row["count"]
        if held > most:
            return 2 ** (row["power"] + 1)
    return 1


def _counted_by_text(codes: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, code and count of the distinct ``wanted`` codes of each text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[wanted]
    codes = codes[wanted]
    order = np.lexsort([codes, text])
    text, codes = text[order], codes[order]
    first = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])])[:len(codes)])
    return text[first], codes[first], np.diff(np.append(first, len(codes)))


def score_texts(docs: DataFrame, training: DataFrame, shared: int = SHARED) -> DataFrame:
    """Score whole texts of ``docs`` (``doc_id, held_out, text``) by what ``training`` (``doc_id, text``) holds.

    ``score`` is the mixer's log10 probability of the text's bytes and its end,
    ``bits_per_byte`` the same per byte. ``base_score`` sums log10((c + 1) / (N + V + 1))
    over the words and one end mark, c being the token's count in training, N all
    tokens and V the distinct ones; ``n_known`` counts tokens with c > 0. A null text
    is empty: one end mark. Words are told apart by a 64-bit hash. Frequent words and byte
    grams are looked up in shared tables of at most ``shared`` each, the others by a join.
    """
    spark = docs.sparkSession
    counts = checkpointed(corpus_counts(training))
    texts = training.count()
    words = counts.filter("kind = 0").select("code", "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n_train, distinct = total["n"] + texts, total["v"] + (texts > 0)
    base = np.log10(n_train + distinct + 1)
    grams = checkpointed(by_context(counts.filter("kind = 1").select("code", "n")))
    short = short_counts(grams)
    mixer = fit_mixer(grams, short)
    frequent = gram_scores(grams.withColumn("wanted", F.col("n") >= _shared_from(grams, shared)), short, mixer)
    table = frequent.toArrow().sort_by("code")
    common_grams = spark.sparkContext.broadcast([table[name].to_numpy() for name in ("code", "n", "score")])
    least = _shared_from(words, shared)
    table = words.filter(F.col("n") >= least).toArrow().sort_by("code")
    common = spark.sparkContext.broadcast((table["code"].to_numpy(), table["n"].to_numpy()))
    schema = ("doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, logs double, score double, "
              "kind int, code long, n long")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_score = SharedScores(*common_grams.value)
        codes, n = common.value
        names = [f.split()[0] for f in schema.split(", ")]
        for rows, data, offsets in text_slices(batches):
            grams, ends = byte_grams(data, offsets)
            found, shared_gram = gram_score(grams)
            hashes, bounds = word_hashes(data, offsets)
            at = np.searchsorted(codes, hashes)
            known = codes[np.minimum(at, len(codes) - 1)] == hashes if len(codes) else np.zeros(len(hashes), bool)
            logs = np.zeros(len(hashes))
            logs[known] = np.log10(n[at[known]] + 1.0)
            none = [pa.nulls(len(rows), kind) for kind in (pa.int32(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(1), pa.array(np.diff(offsets)), pa.array(np.diff(bounds) + 1),
                pa.array(sums_by_text(known.astype(np.int64), bounds).astype(np.int64)),
                pa.array(sums_by_text(logs, bounds)), pa.array(sums_by_text(found, ends)), *none], names)
            for kind, rare in enumerate((_counted_by_text(hashes, bounds, ~known), _counted_by_text(grams, ends, ~shared_gram))):
                text, code, times = rare
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(text)), pa.nulls(len(text), pa.bool_()),
                    *[pa.nulls(len(text), pa.int64())] * 3, *[pa.nulls(len(text), pa.float64())] * 2,
                    pa.array(np.full(len(text), kind, np.int32)), pa.array(code), pa.array(times)], names)

    found = checkpointed(docs.select("doc_id", "held_out", "text").mapInArrow(score, schema))
    rare_words = found.filter("kind = 0").select("doc_id", "code", F.col("n").alias("n_known")).join(
        words.filter(F.col("n") < least), "code").select(
        "doc_id", "n_known", (F.col("n_known") * F.log10(F.col("n") + 1)).alias("logs"))
    asked = found.filter("kind = 1").select("doc_id", "code", F.col("n").alias("times"))
    wanted = asked.select("code").distinct().select("code", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted"))
    scores = gram_scores(by_context(grams.withColumn("wanted", F.lit(False)).unionByName(wanted)), short, mixer)
    rare_grams = asked.join(scores.select("code", "score"), "code").select("doc_id", (F.col("times") * F.col("score")).alias("score"))
    whole = found.filter("kind is null").drop("kind", "code", "n").unionByName(rare_words, True).unionByName(rare_grams, True)
    whole = whole.groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + int(texts > 0)).alias("n_known"), F.sum("logs").alias("logs"), F.sum("score").alias("score"),
        F.sum("n_bytes").alias("n_bytes"))
    return whole.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(texts + 1)) - F.col("n_tokens") * float(base)).alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.withColumn("held_out", held_out(2, 7)), docs.filter(~held_out(2, 7)).select("doc_id", "text"))
