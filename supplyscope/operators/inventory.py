"""Stock alerts and just-in-time reorder advice from inventory counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.numeric import safe_ratio

# Stock below this multiple of the reorder level raises a warning.
WARNING_FACTOR = 1.2
# Extra days of slack, on top of lead time, before advice turns from 'within' to 'reorder in'.
ORDER_TODAY_SLACK_DAYS = 1
ORDER_WITHIN_SLACK_DAYS = 5


def latest_counts(inventory: DataFrame) -> DataFrame:
    """The latest count per material_id (largest counted_at); copies count once."""
    w = Window.partitionBy("material_id").orderBy(F.col("counted_at").desc())
    return (inventory.withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") == 1).drop("_pick"))


def _days_remaining():
    return safe_ratio(F.col("current_stock"), F.col("daily_consumption"))


def _alert_status():
    stock, level = F.col("current_stock"), F.col("reorder_level")
    return (F.when(stock.isNull(), F.lit(None))
            .when(stock < level, "CRITICAL")
            .when(stock < F.lit(WARNING_FACTOR) * level, "WARNING")
            .otherwise("OK"))


def _days_left():
    return F.floor(_days_remaining()).cast("long")


def _order_now():
    return F.col("current_stock") < F.col("reorder_level")


def inventory_alert(latest: DataFrame) -> DataFrame:
    """Fractional days of stock left and a CRITICAL / WARNING / OK status."""
    return latest.select("material_id", "material_name", "current_stock", "reorder_level", "daily_consumption",
                         _days_remaining().alias("days_remaining"), _alert_status().alias("alert_status"))


def stockout_alerts(latest: DataFrame) -> DataFrame:
    """Whole days of stock left and whether to order now."""
    return latest.select("material_id", "material_name", "current_stock", "reorder_level",
                         _days_left().alias("days_left"), _order_now().alias("order_now"))


def _with_reorder_advice(df: DataFrame, best: DataFrame) -> DataFrame:
    b = best.select("supplier_id", "lead_time_days")
    days, lead = F.col("days_left"), F.col("lead_time_days")
    action = (F.when(days.isNull() | lead.isNull(), F.lit(None))
              .when(days <= lead + ORDER_TODAY_SLACK_DAYS, "order_today")
              .when(days <= lead + ORDER_WITHIN_SLACK_DAYS, "order_within")
              .otherwise("reorder_in"))
    # ``best`` has at most one row, so broadcasting it is bounded; a left
    # join keeps every material when no supplier is scored.
    return (df.join(F.broadcast(b), how="left")
            .withColumn("action", action)
            .withColumn("days_to_order", (days - lead).cast("long")))


def jit_reorder(alerts: DataFrame, best: DataFrame) -> DataFrame:
    """Reorder timing per material given the best supplier's lead time L."""
    return _with_reorder_advice(alerts, best).select(
        "material_id", "material_name", "days_left", "supplier_id", "lead_time_days", "action", "days_to_order")


def replenishment_plan(latest: DataFrame, best: DataFrame) -> DataFrame:
    """Alert level, days left, order-now flag and reorder timing per material, in one pass."""
    enriched = latest.select("material_id", "material_name", _alert_status().alias("alert_status"),
                             _days_remaining().alias("days_remaining"), _days_left().alias("days_left"),
                             _order_now().alias("order_now"))
    return _with_reorder_advice(enriched, best).select(
        "material_id", "material_name", "alert_status", "days_remaining", "days_left", "order_now",
        "supplier_id", "action", "days_to_order")
