"""Positions and running sums in one global order, computed in parallel.

A window with an ORDER BY but no PARTITION BY moves every row into a single
task. Rows are range-partitioned on the full sort key instead, each
partition numbers (or sums) its own rows with a partitioned window, and a
small table of per-partition totals turns local figures into global ones.
Ties are split across partitions only by the trailing key columns, so the
sort key must end in a unique column for the result to be repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.session import checkpointed


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Add, for each name in ``values``, the sum of that value over all earlier rows.

    "Earlier" means strictly before the row in ``order``; the first row gets 0.
    Null values count as 0.
    """
    ranged = _ranged(df, order, partitions)
    for name, v in values.items():
        ranged = ranged.withColumn("_v_" + name, F.coalesce(v, F.lit(0)))
    # The partition totals and the rows must see the same range partitioning;
    # a checkpoint fixes it once instead of trusting two samplings to agree.
    ranged = checkpointed(ranged)
    names = list(values)
    totals = ranged.groupBy("_part").agg(*[F.sum("_v_" + n).alias("_t_" + n) for n in names])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the per-partition offsets are a table of at most
    # spark.sql.shuffle.partitions rows, so broadcasting it is bounded.
    offsets = totals.select("_part", *[F.coalesce(F.sum("_t_" + n).over(before), F.lit(0)).alias("_o_" + n)
                                       for n in names])
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), "_part", "inner")
    for n in names:
        out = out.withColumn(n, F.col("_o_" + n) + F.coalesce(F.sum("_v_" + n).over(local), F.lit(0)))
    return out.drop("_part", *["_v_" + n for n in names], *["_o_" + n for n in names])


def global_row_number(df: DataFrame, order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n, the position of each row in ``order``."""
    out = running_totals(df, order, {"_before": F.lit(1)}, partitions)
    return out.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before")
