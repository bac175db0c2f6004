"""Rule-based delivery risk per supplier and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.calendar import WEATHER_RISK

# Weights of the late-delivery rule: unreliability, geopolitics, strikes, weather.
LATE_WEIGHTS = (0.35, 0.25, 0.20, 0.20)
# Weight of unreliability in the partial-delivery rule and of poor quality in the quality-issue rule.
PARTIAL_WEIGHT = 0.4
QUALITY_WEIGHT = 0.3


def rule_based_risk(suppliers: DataFrame) -> DataFrame:
    """P(late), P(partial) and P(quality issue) for every supplier in every month."""
    months = F.array(*[F.struct(F.lit(i + 1).alias("month"), F.lit(w).alias("weather_risk"))
                       for i, w in enumerate(WEATHER_RISK)])
    base = suppliers.select("supplier_id", "reliability_score", "geopolitical_risk", "strike_risk",
                            "quality_score", F.inline(months))
    wr, wg, ws, ww = LATE_WEIGHTS
    p_late = (wr * (1 - F.col("reliability_score")) + wg * F.col("geopolitical_risk")
              + ws * F.col("strike_risk") + ww * F.col("weather_risk"))
    return base.select("supplier_id", "month", "weather_risk", p_late.alias("p_late"),
                       (PARTIAL_WEIGHT * (1 - F.col("reliability_score"))).alias("p_partial"),
                       (QUALITY_WEIGHT * (1 - F.col("quality_score"))).alias("p_quality_issue"))
