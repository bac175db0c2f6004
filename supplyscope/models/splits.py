"""Repeatable train/test splits and folds keyed by a row id and a seed.

A row's side depends on a hash of its id and the seed only, never on
partitioning. The stratified forms need exact counts per class: they cut each
class at the hash that holds the wanted rank. The hash is found by counting rows
per range of hashes and narrowing the range, so no rows are sorted or moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.session import checkpointed

SEED = 42
TEST_SHARE = 0.2
# Hashes have 54 bits, of which each count settles 18.
HASH_BITS, STEP_BITS = 54, 18


def hash_fraction(key: Column, seed: int = SEED) -> Column:
    """Uniform number in [0, 1) from a 64-bit hash of ``key`` and ``seed``."""
    h = F.xxhash64(key, F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def holdout_split(df: DataFrame, key: str = "order_id", test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``side`` 'test' for rows whose hash fraction is below ``test``, else 'train'."""
    return df.withColumn("side", F.when(hash_fraction(F.col(key), seed) < test, "test").otherwise("train"))


def _hash(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << HASH_BITS))


def rows_at_ranks(rows: DataFrame, ranks: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, str]]:
    """``(hash, key)`` of the row at each ``(label, rank)``, in order of hash and key within the label.

    ``rows`` has ``label, hash, key``. What reaches the driver is one row per wanted rank.
    """
    spark, found = rows.sparkSession, [(label, rank, 0, rank) for label, rank in ranks]
    wanted = "label int, rank long, prefix long, rest long"
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        within = F.broadcast(spark.createDataFrame(sorted({(f[0], f[2]) for f in found}), "label int, prefix long"))
        counts = (rows.withColumn("prefix", F.shiftright("hash", shift + STEP_BITS)).join(within, ["label", "prefix"])
                  .groupBy("label", "prefix", F.shiftright("hash", shift).alias("bits")).agg(F.count("*").alias("n")))
        upto = F.sum("n").over(Window.partitionBy("label", "prefix").orderBy("bits"))
        ranges = counts.withColumn("upto", upto).join(F.broadcast(spark.createDataFrame(found, wanted)), ["label", "prefix"])
        found = [tuple(r) for r in ranges.filter("rest > upto - n and rest <= upto").select(
            "label", "rank", "bits", F.expr("rest - upto + n")).collect()]
    last = rows.withColumnRenamed("hash", "prefix").join(F.broadcast(spark.createDataFrame(found, wanted)), ["label", "prefix"])
    keys = last.groupBy("label", "rank", "prefix", "rest").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    return {(r.label, r.rank): (r.prefix, r.key) for r in keys.select(
        "label", "rank", "prefix", F.get("keys", (F.col("rest") - 1).cast("int")).alias("key")).collect()}


def _parts(df: DataFrame, key: str, label: str, seed: int, ends: Callable[[int], list[int]]) -> Column:
    """How many of its class's ``ends`` (ranks, given the class's size) lie before each row, in hash order."""
    rows = df.select(F.col(label).cast("int").alias("label"), _hash(key, seed).alias("hash"), F.col(key).cast("string").alias("key"))
    rows = checkpointed(rows)
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    cuts = [(c, rank) for c, n in sizes.items() for rank in ends(n)]
    at = rows_at_ranks(rows, sorted({cut for cut in cuts if cut[1] > 0})) if cuts else {}
    before = F.lit(0)
    for c, rank in cuts:
        last_hash, last_key = at.get((c, rank), (-1, ""))
        after = (_hash(key, seed) > last_hash) | ((_hash(key, seed) == last_hash) & (F.col(key).cast("string") > last_key))
        before = before + F.when((F.col(label) == c) & after, 1).otherwise(0)
    return before


def stratified_split(df: DataFrame, key: str = "order_id", label: str = "delayed", test: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """Add ``side``: within each label, the round(test * n) rows first in hash order are 'test'."""
    before = _parts(df, key, label, seed, lambda n: [round(test * n)])
    return df.withColumn("side", F.when(before == 0, "test").otherwise("train"))


def stratified_folds(df: DataFrame, key: str = "order_id", label: str = "delayed", k: int = 5,
                     seed: int = SEED) -> DataFrame:
    """Add ``fold`` 1..k: each class in hash order, cut into ``k`` parts whose sizes differ by at most one."""
    before = _parts(df, key, label, seed, lambda n: [i * (n // k) + min(i, n % k) for i in range(1, k)])
    return df.withColumn("fold", (before + 1).cast("int"))
