"""Spelling variants: words one edit away from a much more frequent word.

All frequent words form a tree of letters, kept as a table of edges. Search states
``(word, node, what is left of the word)`` walk down the tree level by level: each level
joins them with the edges. The first step from a node replaces or inserts one letter;
after that a state must follow the word exactly. States that end together with a word of
the tree are neighbours. An edge carries up to nine letters, since few words are left so
far down, and most searches end with their first one.

Two words one edit apart agree in their first half or in their last half. So a second
tree holds the words backwards and each word starts half-way down, where few words are
left below a node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.spans import lower_ascii, text_slices
from supplyscope.session import checkpointed, ship_package

RUN = re.compile("[a-zÀ-ÿ]+")
MIN_CHARS = 5
MIN_COUNT = 3
#: Words up to this length are searched in the tree, one level for each letter; longer ones by hashes.
TREE_CHARS = 64
END = "."
EDGE_CHARS = 9
SLICE_BYTES = 16_000_000
MULTIPLIER = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the letter runs of all texts, A-Z in lower case, that are long and frequent enough.

    Letters are A-Z and U+00C0 to U+00FF. Null and empty texts have no words.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, size=SLICE_BYTES):
            found, low = Counter(), lower_ascii(data)
            for a, b in zip(offsets, offsets[1:]):
                found.update(RUN.findall(str(low[a:b], "utf-8", "replace")))
            words = [w for w in found if len(w) >= min_chars]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def tree_neighbours(words: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Pairs ``word, near`` one edit apart, each at least once, among words of ``shortest`` to ``longest`` letters."""
    both = [words.select("word", F.lit(backward).alias("backward"), F.concat(text, F.lit(END)).alias("text"))
            for backward, text in ((0, F.col("word")), (1, F.reverse("word")))]
    texts = both[0].unionByName(both[1])
    unedited = _nodes(texts, F.length("text") - 1, 0)
    states = unedited.select("word", "backward", "node", F.explode(F.array(_move("replace"), _move("insert"))).alias("step"))
    states = states.select("word", "backward", "node", "step.*")
    found = []
    for depth in range(shortest // 2, max(longest, shortest // 2) + 1, EDGE_CHARS):
        edges = _nodes(texts, F.length("text") - 2, depth).select(
            "backward", "node", F.substring("left", 1, 1).alias("letter"), F.substring("left", 2, EDGE_CHARS - 1).alias("label"))
        edges = edges.withColumn("key", F.xxhash64("backward", "node", "label")).repartition("key").distinct()
        label = F.substring("left", 1, EDGE_CHARS - 1)
        steps = states.withColumn("key", F.xxhash64("backward", "node", label))
        # One number to join by sorts faster than texts do; the texts then rule out equal hashes of different ones.
        differ = ((F.col("s.backward") != F.col("e.backward")) | (F.col("s.node") != F.col("e.node"))
                  | (F.substring("s.left", 1, EDGE_CHARS - 1) != F.col("e.label")))
        allowed = (F.when(differ, False).when(F.col("move") == "replace", F.col("letter") > F.col("here"))
                   .when(F.col("move") == "follow", F.col("letter") == F.col("here")).otherwise(True))
        moved = checkpointed(steps.alias("s").join(edges.alias("e"), (F.col("s.key") == F.col("e.key")) & allowed).select(
            "word", "s.backward", F.concat("s.node", "letter", "label").alias("node"),
            F.expr(f"substring(left, {EDGE_CHARS})").alias("left")))
        found.append(moved.filter("left = ''").select("word", "backward", F.rtrim("node", F.lit(END)).alias("near")))
        states = moved.filter("left <> ''").select("word", "backward", "node", _move("follow").alias("step"))
        states = states.select("word", "backward", "node", "step.*")
    ended = reduce(DataFrame.unionByName, found)
    return ended.select("word", F.when(F.col("backward") == 1, F.reverse("near")).otherwise(F.col("near")).alias("near"))


def _move(name: str) -> Column:
    """A move with the letter ``here`` that it compares with the edge's, and what is ``left`` of the word after it."""
    left = F.col("left") if name == "insert" else F.expr("substring(left, 2)")
    return F.struct(F.lit(name).alias("move"), F.substring("left", 1, 1).alias("here"), left.alias("left"))


def _nodes(texts: DataFrame, length: Column, depth: int) -> DataFrame:
    """Each text cut at every depth from half its ``length`` (rounded up when read backwards) to its end."""
    start = F.greatest(F.floor((length + F.col("backward")) / 2), F.lit(depth)).cast("int")
    last = F.length("text") - 1
    depths = F.explode(F.when(start <= last, F.sequence(start, last))).alias("depth")
    return texts.select("word", "backward", "text", depths).select(
        "word", "backward", F.expr("substring(text, 1, depth)").alias("node"), F.expr("substring(text, depth + 1)").alias("left"))


def hashed_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` one edit apart, each once, among words of any length.

    Two words that differ by one replaced letter are equal without it; a word with an
    inserted letter is equal to the other without it. Hashes of each word without each
    of its letters find both; the words themselves are then compared.
    """
    ship_package(words.sparkSession)
    words = checkpointed(words.select("word")).withColumn("id", F.monotonically_increasing_id())

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = hashes_without_one(word)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), number)), pa.array(np.arange(-1, len(word), dtype=np.int32)), pa.array(hashes)],
                    ["id", "gone", "hash"])

    hashes = checkpointed(words.mapInArrow(shorten, "id long, gone int, hash long"))
    cut, whole = hashes.filter("gone >= 0"), hashes.filter("gone < 0").select("hash", F.col("id").alias("other"))
    replaced = cut.join(cut.select("hash", "gone", F.col("id").alias("other")), ["hash", "gone"]).filter("id < other")
    pairs = replaced.select("id", "other", "gone", F.lit(True).alias("both")).unionByName(
        cut.join(whole, "hash").select("id", "other", "gone", F.lit(False).alias("both")))
    pairs = pairs.groupBy("id", "other", "both").agg(F.min("gone").alias("gone"))
    pairs = pairs.join(words, "id").join(words.select(F.col("id").alias("other"), F.col("word").alias("near")), "other")
    near = F.when(F.col("both"), _without("near")).otherwise(F.col("near"))
    return pairs.filter(_without("word") == near).select("word", "near")


def _without(name: str) -> Column:
    """The text of a column without its letter number ``gone``."""
    return F.concat(F.expr(f"substring({name}, 1, gone)"), F.expr(f"substring({name}, gone + 2)"))


def hashes_without_one(word: str) -> np.ndarray:
    """Hash of the whole word, then of the word without its first, second, ... letter."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(letters), MULTIPLIER, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
    behind = (sums[-1] - sums[1:]) * np.uint64(pow(MULTIPLIER, -1, 2**64))
    return np.concatenate([sums[-1:], sums[:-1] + behind]).view(np.int64)


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``word, near`` of different words one inserted, deleted or replaced letter apart, in both orders."""
    length = F.length("word")
    short = words.filter(length <= TREE_CHARS + 1)
    shortest, longest = short.agg(F.min(length), F.max(length)).first()
    pairs = tree_neighbours(short, shortest or 0, longest or 0)
    pairs = pairs.unionByName(hashed_neighbours(words.filter(length > TREE_CHARS))).distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each frequent word of the corpus with the more usual word that it may be a variant of.

    ``form`` is the neighbour with the largest count (the first in code-point order
    among equals) if it is at least twice as frequent as the word, else null; ``root``
    is where following the forms ends. ``n``, ``n_near`` and ``form_n`` count the word,
    its neighbours and its form.
    """
    words = checkpointed(count_words(docs))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = neighbours(words).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    best = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= 2 * F.col("n")
    best = checkpointed(best.withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))}))
    roots = follow(best.filter("form is not null").select("word", F.col("form").alias("root")))
    return best.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(steps: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word by ``steps`` of the same columns.

    Each round doubles the distance. A form is twice as frequent as its word, so even
    chains over the largest corpora end after a few rounds.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            return steps
