"""Approximate per-group statistics from mergeable sketches.

Both aggregates are computed map-side and merged, so a supplier or month
that holds a large share of the rows adds no straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.calendar import month_label

# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def delay_quantiles(delivered_facts: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate delay-day quantiles per supplier over delivered orders."""
    d = delivered_facts.filter(F.col("delay_days").isNotNull())
    agg = d.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("delay_days", list(quantiles), QUANTILE_ACCURACY).alias("_q"))
    names = [f"p{int(round(q * 100))}_delay_days" for q in quantiles]
    return agg.select("supplier_id", "delivered_orders",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def monthly_distinct(current: DataFrame) -> DataFrame:
    """Order lines and estimated distinct materials and suppliers per order month."""
    return (current.groupBy(month_label(F.col("order_date")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.approx_count_distinct("material_id", DISTINCT_RSD).alias("materials_est"),
                 F.approx_count_distinct("supplier_id", DISTINCT_RSD).alias("suppliers_est")))
