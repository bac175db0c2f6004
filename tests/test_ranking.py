"""Parallel positions and running sums equal a single-task window on data with ties and a hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from supplyscope.operators.ranking import global_row_number, running_totals


def test_running_totals_match_window(spark):
    rnd = random.Random(3)
    # Made-up rows: a third share one value, others are spread, a few nulls.
    rows = [(i, 7 if i % 3 == 0 else rnd.randint(0, 50), None if i % 17 == 0 else rnd.randint(-5, 20))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k long, v long")
    order = [F.col("k").desc(), F.col("id").asc()]
    got = running_totals(df, order, {"before": F.col("v")}, partitions=7).select("id", "before")
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(w), F.lit(0)).alias("before"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    pos = global_row_number(df, order, "pos", partitions=5).select("id", "pos")
    want_pos = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert pos.exceptAll(want_pos).count() == 0
    small = global_row_number(df, order, "pos").select("id", "pos")
    assert small.exceptAll(want_pos).count() == 0
