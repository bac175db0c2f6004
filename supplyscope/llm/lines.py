"""Corpus-wide removal of repeated lines.

Documents arrive in batches of ascending ``doc_id``. The keys of all lines seen
so far are kept as sorted runs of hashes on shared storage. A batch is joined
with the runs: a known key belongs to an earlier document, so its lines go; new
keys are written as a run of the lowest level. When a level holds ``FANOUT``
runs they are merged into one run of the next level, so a key is rewritten only
a logarithmic number of times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.arrays import let
from supplyscope.session import checkpointed, output_path

MIN_KEY_CHARS = 10
BATCHES = 4
FANOUT = 3
#: A key with more than this share of a batch's lines is joined by broadcast; there are fewer than 1 / share of them.
HOT_SHARE = 0.001
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit("\x20\x09\x0a\x0b\x0c\x0d"))


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id``, line number and 128-bit hash of every line whose key has ten or more characters."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text"), "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", line_key(F.col("line")).alias("key"))
    return lines.filter(F.length("key") >= MIN_KEY_CHARS).select(
        "doc_id", "line_no", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """Levelled runs of ``(h1, h2)``, each sorted by hash and holding different keys from all others."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, 0
        self.levels: list[list[DataFrame]] = []

    def keys(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, keys: DataFrame, level: int = 0) -> None:
        path = f"{self.folder}/run-{self.written:05d}"
        self.written += 1
        keys.select(*KEY).repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self.spark.read.schema("h1 long, h2 long").parquet(path))
        if len(self.levels[level]) == FANOUT:
            merged, self.levels[level] = reduce(DataFrame.unionByName, self.levels[level]), []
            self.add(merged, level + 1)


def repeated_lines(hashes: DataFrame, runs: LineRuns) -> DataFrame:
    """Lines of one batch whose key an earlier document holds; adds the batch's new keys to the runs."""
    keys = checkpointed(hashes.groupBy(*KEY).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
                                                 F.count("*").alias("n")))
    known = runs.keys()
    if known is not None:
        seen = keys.join(known.withColumn("seen", F.lit(True)), KEY, "left")
    else:
        seen = keys.withColumn("seen", F.lit(None).cast("boolean"))
    seen = checkpointed(seen)
    runs.add(seen.filter("seen is null"))
    repeated = seen.filter("seen or last > owner").withColumn("owner", F.when(F.col("seen").isNull(), F.col("owner")))
    lines = seen.agg(F.sum("n")).first()[0] or 0
    many = F.col("n") > HOT_SHARE * lines
    columns = ["doc_id", "line_no", "owner"]
    found = (hashes.join(F.broadcast(repeated.filter(many)), KEY).select(*columns)
             .unionByName(hashes.join(repeated.filter(~many), KEY).select(*columns)))
    return found.filter("owner is null or doc_id > owner").select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Remove lines that an earlier document also has; adds ``n_lines`` (before) and ``n_dropped``.

    Lines are cut at ``\\n``; a null or empty text is one empty line and comes back
    empty. A line whose key has at least ten characters and occurs in two or more
    documents stays only in the one with the smallest ``doc_id``, where all its
    repeats stay. Different texts need different ids; a row loaded twice comes back
    twice, each with its own counts. Other columns pass through.
    """
    spark = docs.sparkSession
    hashes = checkpointed(line_hashes(docs))
    bounds = hashes.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0]
    runs = LineRuns(spark, output_path(spark, "line-runs", uuid.uuid4().hex))
    edges = [None, *sorted(set(bounds or [])), None]
    parts = []
    for low, high in zip(edges, edges[1:]):
        batch = hashes
        batch = batch if low is None else batch.filter(F.col("doc_id") > low)
        batch = batch if high is None else batch.filter(F.col("doc_id") <= high)
        parts.append(repeated_lines(batch, runs))
    gone = reduce(DataFrame.unionByName, parts).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set("line_no").alias("_gone"))
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    text = F.coalesce("text", F.lit(""))
    return joined.withColumns({
        "text": F.when(F.col("_gone").isNull(), text).otherwise(let(F.split(text, "\n"), _without(F.col("_gone")))),
        "n_lines": F.size(F.split(text, "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")}).drop("_gone")


def _without(gone: Column) -> Callable[[Column], Column]:
    """Joins the lines whose numbers are not in ``gone``."""
    def joined(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    return joined


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
