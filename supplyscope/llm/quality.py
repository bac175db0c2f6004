"""Quality rules for documents, applied as a short-circuit cascade.

Every rule is a Spark SQL condition that a good document meets. A small sample
tells how long each rule takes and how many documents it rejects; the cascade
then tries the rule with the most rejections per second first, so most bad
documents leave after one cheap test. The order changes the cost only: a
document is kept exactly if it meets every rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.arrays import let

SPACE = r"[\x20\x09-\x0D]+"
#: A whole word that the next word repeats.
STUTTER = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]++(?=\1(?![^\x20\x09-\x0D]))"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """``keeps`` is true for documents that pass; null counts as passing."""

    name: str
    keeps: Column


@dataclass(frozen=True)
class Estimate:
    rule: Rule
    seconds: float
    rejected: float

    @property
    def yield_per_second(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


def text_rules() -> list[Rule]:
    """Rules on the columns ``text`` and those of ``text_statistics``.

    What only one rule needs (capitals, stutters) is counted inside that rule,
    so a document that an earlier rule rejects never pays for it.
    """
    text, words = F.col("text"), F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") <= 0.2 * words),
        Rule("word_length", (F.col("word_chars") / words).between(2, 25)),
        Rule("duplicate_lines", F.col("n_dup_lines") <= 0.5 * F.size(F.split(text, "\n"))),
        Rule("repeated_windows", F.col("n_repeat_words") <= 0.3 * words),
        Rule("shouting", F.regexp_count(text, F.lit(r"\p{Lu}")) <= 0.5 * F.col("word_chars")),
        Rule("stuttering", F.regexp_count(text, F.lit(STUTTER)) <= 0.3 * words),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word and repetition counts of the whole ``text``; a null text has no words.

    ``n_repeat_words`` counts the words inside runs of eight words that occur at
    least twice in the text. Runs are compared by a 64-bit hash. Only texts in
    which some run repeats pay for locating them. Columns named like a count are
    replaced; all others stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("n_repeat_words")))
    names = ["n_words", "word_chars", "n_repeat_words", "n_symbols", "n_dup_lines"]
    return docs.select(
        F.struct(*[c for c in docs.columns if c not in names]).alias("doc"), counts.alias("counts"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc.*", "counts.*", "n_symbols", "n_dup_lines")


def _repeated_words(words: Column) -> Column:
    """Number of words, given by their hashes, that stand in a repeated run of eight."""
    def doubled(length: int) -> Callable[[Column], Column]:
        return lambda x: F.zip_with(x, F.slice(x, length + 1, F.size(x)), lambda a, b: F.xxhash64(a, b))

    runs = words
    for length in (1, 2, 4):
        runs = let(runs, doubled(length))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(F.slice(runs, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), lambda r: F.when(
            F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(_covered_words(r))))


def _covered_words(runs: Column) -> Column:
    """Words covered by the runs that occur twice or more, each word once."""
    def starts(x: Column) -> Column:
        same = F.transform(x, lambda a, i: F.when(
            (F.get(x, i - 1)["h"] == a["h"]) | (F.get(x, i + 1)["h"] == a["h"]), a["i"]))
        return F.sort_array(F.array_compact(same))

    def add(acc: Column, i: Column) -> Column:
        return F.struct((acc["covered"] + i + WINDOW - F.greatest(i, acc["end"])).alias("covered"),
                        (i + WINDOW).alias("end"))

    numbered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    nothing = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(let(numbered, starts), nothing, add)["covered"]


def estimate(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Estimate]:
    """Time and rejection share of each rule on a random sample of about ``sample_rows`` documents."""
    total = docs.count()
    sample = text_statistics(docs.sample(min(1.0, sample_rows / max(total, 1)), seed=7)).persist()
    rows = max(sample.count(), 1)

    def seconds(condition: Column) -> tuple[float, int]:
        job = sample.agg(F.sum(F.when(condition, 0).otherwise(1)))
        took = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = job.first()[0]
            took.append(time.perf_counter() - began)
        return min(took), rejected or 0

    idle, _ = seconds(F.lit(True))
    found = []
    for rule in rules:
        took, rejected = seconds(F.coalesce(rule.keeps, F.lit(True)))
        found.append(Estimate(rule, max(took - idle, 1e-4), rejected / rows))
    sample.unpersist()
    return found


def cascade(estimates: list[Estimate]) -> Column:
    """True for documents that meet all rules; rules with the most rejections per second come first."""
    order = sorted(estimates, key=lambda e: -e.yield_per_second)
    return reduce(lambda kept, e: kept.when(~F.coalesce(e.rule.keeps, F.lit(True)), F.lit(False)), order,
                  F.when(F.lit(False), F.lit(False))).otherwise(F.lit(True))


def quality_filter(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Add the text statistics, ``base_failed`` (too short or too repetitive) and the verdict ``kept``.

    An empty or null text has no words and fails. Other columns stay; equal rows
    get equal verdicts.
    """
    verdict = cascade(estimate(docs, text_rules(), sample_rows))
    counted = text_statistics(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and keep verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return quality_filter(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       "n_repeat_words", "base_failed", "kept")
