"""Stock alert and reorder jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscope.operators import inventory as inv
from supplyscope.operators.suppliers import best_supplier
from supplyscope.plans.common import dataset_root, tables
from supplyscope.plans.scorecard import supplier_stats, with_stats
from supplyscope.sources import store


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.latest_counts(tables(spark, data_dir).inventory)


def _best(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_supplier(supplier_stats(spark, data_dir), tables(spark, data_dir).suppliers)


def inventory_alert_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.inventory_alert(_latest(spark, data_dir))


_LATEST = """
WITH latest AS (
  SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY counted_at DESC) AS _pick FROM inventory)
  WHERE _pick = 1)
"""

_ALERT_COLS = """
CASE WHEN daily_consumption = 0 THEN NULL ELSE current_stock / daily_consumption END AS days_remaining,
CASE WHEN current_stock IS NULL THEN NULL WHEN current_stock < reorder_level THEN 'CRITICAL'
     WHEN current_stock < 1.2 * reorder_level THEN 'WARNING' ELSE 'OK' END AS alert_status
"""

_STOCK_COLS = """
CAST(CASE WHEN daily_consumption = 0 THEN NULL ELSE floor(current_stock / daily_consumption) END AS BIGINT) AS days_left,
current_stock < reorder_level AS order_now
"""

# Latest count per material with fractional days and alert level.
INVENTORY_ALERT_VIEW_SQL = _LATEST + (
    "SELECT material_id, material_name, current_stock, reorder_level, daily_consumption," + _ALERT_COLS
    + "FROM latest")


def stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.stockout_alerts(_latest(spark, data_dir))


# Whole days left and order-now flag.
STOCKOUT_ALERTS_SQL = _LATEST + (
    "SELECT material_id, material_name, current_stock, reorder_level," + _STOCK_COLS + "FROM latest")


def jit_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.jit_reorder(inv.stockout_alerts(_latest(spark, data_dir)), _best(spark, data_dir))


_LATEST_CTE = """
, latest AS (
  SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY counted_at DESC) AS _pick FROM inventory)
  WHERE _pick = 1)
"""


def _with_best(body: str) -> str:
    return with_stats(_LATEST_CTE + """
, best AS (
  SELECT st.supplier_id, CAST(floor(s.distance_km / 200) + 2 AS INTEGER) AS lead_time_days
  FROM stats st JOIN suppliers s USING (supplier_id)
  WHERE st.health_score IS NOT NULL ORDER BY st.health_score DESC, st.supplier_id LIMIT 1),
sa AS (SELECT latest.*, """ + _STOCK_COLS + "," + _ALERT_COLS + """ FROM latest),
j AS (
  SELECT sa.*, best.supplier_id, best.lead_time_days,
         CASE WHEN days_left IS NULL OR lead_time_days IS NULL THEN NULL
              WHEN days_left <= lead_time_days + 1 THEN 'order_today'
              WHEN days_left <= lead_time_days + 5 THEN 'order_within' ELSE 'reorder_in' END AS action,
         CAST(days_left - lead_time_days AS BIGINT) AS days_to_order
  FROM sa LEFT JOIN best ON TRUE)
""" + body)


# Reorder timing via the best supplier's lead time.
JIT_REORDER_SQL = _with_best(
    "SELECT material_id, material_name, days_left, supplier_id, lead_time_days, action, days_to_order FROM j")


def stockout_replenishment_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.replenishment_plan(_latest(spark, data_dir), _best(spark, data_dir))


def stockout_replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replenishment plan table and return it."""
    path = dataset_root(spark, data_dir) + "/tables/replenishment_plan"
    return store.replace_table(stockout_replenishment_plan_rows(spark, data_dir), path)


# Alerts page as one plan per material.
STOCKOUT_REPLENISHMENT_PLAN_SQL = _with_best(
    "SELECT material_id, material_name, alert_status, days_remaining, days_left, order_now, supplier_id, action, "
    "days_to_order FROM j")
