"""Data-quality and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscope.operators import approx, quality
from supplyscope.operators.orders import delivered
from supplyscope.plans.common import current, facts, tables, with_facts


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality.integrity_report(current(spark, data_dir), facts(spark, data_dir), t.suppliers, t.materials,
                                    t.inventory)


def _null_checks(table: str, source: str, cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'row_count' AS check_name, CAST(count(*) AS BIGINT) AS value "
             f"FROM {source}"]
    parts += [f"SELECT '{table}', 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {source}" for c in cols]
    return "\nUNION ALL ".join(parts)


def _dup(table: str, source: str, key: str) -> str:
    return (f"SELECT '{table}', 'duplicate_key', count(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1)")


_SUP = ["supplier_id", "supplier_name", "location", "distance_km", "price_per_unit", "transport_cost_per_km",
        "reliability_score", "available_stock", "storage_cost_per_day", "geopolitical_risk", "strike_risk",
        "quality_score", "max_capacity"]
_MAT = ["material_id", "material_name", "category", "unit", "base_demand"]
_INV = ["material_id", "material_name", "current_stock", "reorder_level", "storage_capacity", "daily_consumption",
        "counted_at"]
_ORD = ["order_id", "revision", "supplier_id", "material_id", "quantity", "order_date", "expected_delivery",
        "actual_delivery", "delivered_qty", "rejected_qty", "unit_price", "buyer_note", "loaded_at"]

# Row counts, duplicate keys, null counts, orphans and delayed orders per table.
INTEGRITY_REPORT_SQL = with_facts("\nUNION ALL ".join([
    _null_checks("suppliers", "suppliers", _SUP), _dup("suppliers", "suppliers", "supplier_id"),
    _null_checks("materials", "materials", _MAT), _dup("materials", "materials", "material_id"),
    _null_checks("inventory", "inventory", _INV), _dup("inventory", "inventory", "material_id"),
    _null_checks("orders", "cur", _ORD), _dup("orders", "cur", "order_id"),
    "SELECT 'suppliers', 'duplicate_name', count(*) FROM (SELECT supplier_name FROM suppliers GROUP BY supplier_name "
    "HAVING count(DISTINCT supplier_id) > 1)",
    "SELECT 'orders', 'orphan_supplier', count(*) FROM cur WHERE supplier_id IS NOT NULL "
    "AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)",
    "SELECT 'orders', 'orphan_material', count(*) FROM cur WHERE material_id IS NOT NULL "
    "AND material_id NOT IN (SELECT material_id FROM materials)",
    "SELECT 'orders', 'delayed_orders', CAST(coalesce(sum(delayed), 0) AS BIGINT) FROM facts",
]))


def supplier_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.delay_quantiles(delivered(facts(spark, data_dir)))


def monthly_distinct_materials_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.monthly_distinct(current(spark, data_dir))


# Exact figures the two estimates are checked against.
SUPPLIER_DELAY_EXACT_SQL = with_facts("""
SELECT supplier_id, CAST(count(*) AS BIGINT) AS delivered_orders, list(delay_days ORDER BY delay_days) AS delays
FROM facts WHERE actual_delivery IS NOT NULL AND delay_days IS NOT NULL GROUP BY supplier_id
""")

MONTHLY_DISTINCT_EXACT_SQL = with_facts("""
SELECT strftime(order_date, '%Y-%m') AS order_month, CAST(count(*) AS BIGINT) AS order_lines,
       count(DISTINCT material_id) AS materials, count(DISTINCT supplier_id) AS suppliers
FROM cur GROUP BY 1
""")
