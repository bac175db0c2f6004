"""Feature sets of the three models, from order facts or from what-if questions.

Feature order is fixed for each model: saved models take their
inputs by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.calendar import DEFAULT_WEATHER_RISK, weather_risk
from supplyscope.operators.orders import cost_overrun, delivered

DELAY_FEATURES = ["distance_km", "quantity", "price_per_unit", "reliability_score", "geopolitical_risk",
                  "strike_risk", "transport_cost", "weather_risk"]
DELAY_LABEL = "delayed"

OVERRUN_FEATURES = ["distance_km", "quantity", "reliability_score", "geopolitical_risk", "strike_risk",
                    "weather_risk", "delay_days", "partial_delivery", "quality_issue"]
OVERRUN_LABEL = "cost_overrun"

COST_FEATURES = ["distance_km", "quantity", "price_per_unit", "transport_cost", "storage_cost"]
COST_LABEL = "total_cost"

SUPPLIER_FEATURES = ["distance_km", "price_per_unit", "reliability_score", "geopolitical_risk", "strike_risk"]

# Storage days assumed when a question gives none, for the cost and overrun models.
ASSUMED_STORAGE_DAYS = 2


def training_facts(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delivered order facts with supplier attributes and the signed cost overrun."""
    attrs = suppliers.select("supplier_id", *SUPPLIER_FEATURES)
    return delivered(cost_overrun(facts, suppliers)).join(attrs, "supplier_id", "inner")


def open_order_rows(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Order facts that have not arrived yet, with the delay model's features."""
    attrs = suppliers.select("supplier_id", *SUPPLIER_FEATURES)
    return facts.filter(F.col("actual_delivery").isNull()).join(attrs, "supplier_id", "inner")


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def _array(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def delay_rows(training: DataFrame) -> DataFrame:
    """order_id, the eight delay features, ``features`` as an array, and the label."""
    rows = _complete(training, [*DELAY_FEATURES, DELAY_LABEL])
    return rows.select("order_id", *DELAY_FEATURES, _array(DELAY_FEATURES).alias("features"), DELAY_LABEL)


def overrun_rows(training: DataFrame) -> DataFrame:
    rows = _complete(training, [*OVERRUN_FEATURES, OVERRUN_LABEL])
    return rows.select("order_id", *OVERRUN_FEATURES, OVERRUN_LABEL)


def cost_rows(training: DataFrame) -> DataFrame:
    rows = _complete(training, [*COST_FEATURES, COST_LABEL])
    return rows.select("order_id", *COST_FEATURES, COST_LABEL)


def _with_supplier(requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    attrs = suppliers.select("supplier_id", *SUPPLIER_FEATURES, "transport_cost_per_km", "storage_cost_per_day")
    return requests.join(attrs, "supplier_id", "inner")


def delay_question_rows(requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delay-model features for each question about one supplier, quantity and month."""
    j = _with_supplier(requests, suppliers)
    j = j.withColumn("weather_risk", weather_risk(F.col("month"), DEFAULT_WEATHER_RISK)).withColumn(
        "transport_cost", F.col("distance_km") * F.col("transport_cost_per_km"))
    return _complete(j, DELAY_FEATURES)


def cost_question_rows(requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Cost-model features, assuming two days of storage."""
    j = _with_supplier(requests, suppliers)
    j = (j.withColumn("transport_cost", F.col("distance_km") * F.col("transport_cost_per_km"))
         .withColumn("storage_cost", F.lit(ASSUMED_STORAGE_DAYS) * F.col("storage_cost_per_day")))
    return _complete(j, COST_FEATURES)


def overrun_question_rows(requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Overrun-model features: the assumed outcome of the question, 2 delay days and no flags by default."""
    j = _with_supplier(requests, suppliers)
    j = (j.withColumn("weather_risk", weather_risk(F.col("month"), DEFAULT_WEATHER_RISK))
         .withColumn("delay_days", F.coalesce(F.col("delay_days"), F.lit(ASSUMED_STORAGE_DAYS)))
         .withColumn("partial_delivery", F.coalesce(F.col("partial_delivery"), F.lit(0)))
         .withColumn("quality_issue", F.coalesce(F.col("quality_issue"), F.lit(0))))
    return _complete(j, OVERRUN_FEATURES)
