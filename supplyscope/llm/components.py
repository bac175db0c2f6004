"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of the links ``a, b``; the root is the component's smallest node.

    Each round gives every node the smallest root among its neighbours and then
    the root of that root, which halves the way to the end of a chain. Rounds end
    when no root changes. Nodes and links stay on the executors.
    """
    both = links.filter("a <> b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")).filter("a <> b"))
    both = checkpointed(both.distinct())
    roots = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        better = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("near"))
        above = roots.select(F.col("node").alias("near"), F.col("root").alias("above"))
        jumped = checkpointed(better.join(above, "near", "left").select(
            "node", F.col("root").alias("before"), F.least("near", F.coalesce("above", "near")).alias("root")))
        changed = jumped.filter("root <> before").limit(1).count()
        roots = jumped.select("node", "root")
        if not changed:
            return roots
