"""Order loading, validation and enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscope.operators import orders
from supplyscope.plans.common import (CURRENT_ORDERS_SQL, compute_facts, current, current_path, dataset_root,
                                      facts_path, facts_with_overrun, tables, with_facts)
from supplyscope.sources import store
from supplyscope.sources.tables import ORDER_FACTS, PURCHASE_ORDERS


def upsert_current_orders(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Merge extract rows into the current-order table at ``path`` and return the new table.

    Merging keeps the highest revision per order_id across the stored table
    and the batch, so loading the same rows twice, in any split, or after a
    stop gives the same table.
    """
    stored = store.read_latest(spark, path, PURCHASE_ORDERS)
    merged = batch.select(*orders.EXTRACT_COLUMNS)
    if stored is not None:
        merged = stored.unionByName(merged)
    store.write_next(orders.current_orders(merged), path)
    return store.read_latest(spark, path, PURCHASE_ORDERS)


def purchase_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order extract into the current-order table of its files; later jobs over the same files scan it.

    Loading the same files again changes nothing. A replaced extract gets a table of
    its own, so orders that it no longer holds do not stay.
    """
    return upsert_current_orders(spark, tables(spark, data_dir).extract, current_path(spark, data_dir))


PURCHASE_ORDER_LOAD_SQL = CURRENT_ORDERS_SQL


def purchase_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine extract rows that break an order rule; return one row per breach.

    The rows that break none are written to the ``valid_orders`` table, from which
    ``upsert_current_orders`` can load them.
    """
    t = tables(spark, data_dir)
    violations, quarantined, clean = orders.validate_extract(t.extract, t.suppliers, t.materials)
    root = dataset_root(spark, data_dir)
    store.replace_table(quarantined, root + "/tables/order_quarantine")
    store.replace_table(clean, root + "/tables/valid_orders")
    return store.replace_table(violations, root + "/tables/order_violations")


# One row per (order_id, revision, rule) breached, with the number of rows breaking it.
PURCHASE_ORDER_VALIDATION_SQL = """
WITH x AS (
  SELECT p.*, s.supplier_id IS NOT NULL AS s_ok, m.material_id IS NOT NULL AS m_ok,
         count(*) OVER (PARTITION BY p.order_id, p.revision, p.supplier_id, p.material_id, p.quantity,
           p.order_date, p.expected_delivery, p.actual_delivery, p.delivered_qty, p.rejected_qty,
           p.unit_price, p.buyer_note, p.loaded_at) AS n_copies
  FROM purchase_orders p
  LEFT JOIN (SELECT DISTINCT supplier_id FROM suppliers) s ON p.supplier_id = s.supplier_id
  LEFT JOIN (SELECT DISTINCT material_id FROM materials) m ON p.material_id = m.material_id),
r AS (
  SELECT order_id, revision, 'unknown_supplier' AS rule FROM x WHERE NOT s_ok
  UNION ALL SELECT order_id, revision, 'unknown_material' FROM x WHERE material_id IS NULL OR NOT m_ok
  UNION ALL SELECT order_id, revision, 'bad_quantity' FROM x WHERE quantity <= 0
  UNION ALL SELECT order_id, revision, 'missing_expected' FROM x WHERE expected_delivery IS NULL
  UNION ALL SELECT order_id, revision, 'missing_price' FROM x WHERE unit_price IS NULL
  UNION ALL SELECT order_id, revision, 'bad_receipt' FROM x
    WHERE coalesce(delivered_qty > quantity, false) OR coalesce(rejected_qty > delivered_qty, false)
       OR (actual_delivery IS NULL AND delivered_qty IS NOT NULL)
       OR (actual_delivery IS NOT NULL AND delivered_qty IS NULL)
  UNION ALL SELECT order_id, revision, 'repeated_row' FROM x WHERE n_copies > 1)
SELECT order_id, revision, rule, CAST(count(*) AS BIGINT) AS n_rows FROM r GROUP BY ALL
"""


def order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order facts table of the current orders and return it.

    The table is kept per fingerprint of the input files; later jobs over the
    same files scan it instead of re-deriving the facts.
    """
    return store.replace_table(compute_facts(spark, data_dir), facts_path(spark, data_dir), ORDER_FACTS)


ORDER_ENRICHMENT_SQL = with_facts("SELECT * FROM facts")


def cost_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline cost and signed overrun per order fact."""
    return facts_with_overrun(spark, data_dir).select(
        "order_id", "supplier_id", "baseline_cost", "total_cost", "cost_overrun")


COST_OVERRUN_SQL = with_facts("""
SELECT f.order_id, f.supplier_id, f.quantity * s.price_per_unit + f.transport_cost AS baseline_cost,
       f.total_cost, f.total_cost - (f.quantity * s.price_per_unit + f.transport_cost) AS cost_overrun
FROM facts f JOIN suppliers s USING (supplier_id)
""")



def promised_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised delivery date by the lead-time rule for every current order."""
    t = tables(spark, data_dir)
    return orders.promised_delivery(current(spark, data_dir), t.suppliers)


# Promised delivery and its gap to the recorded expected date.
PROMISED_DELIVERY_SQL = with_facts("""
SELECT c.order_id, c.supplier_id, c.order_date, CAST(floor(s.distance_km / 200.0) + 2 AS INTEGER) AS lead_time_days,
       CAST(c.order_date + CAST(floor(s.distance_km / 200.0) + 2 AS INTEGER) AS DATE) AS promised_delivery,
       c.expected_delivery,
       CAST(date_diff('day', CAST(c.order_date + CAST(floor(s.distance_km / 200.0) + 2 AS INTEGER) AS DATE),
                      c.expected_delivery) AS INTEGER) AS promise_gap_days
FROM cur c JOIN suppliers s USING (supplier_id)
""")
