"""Shared derivations of the jobs and the SQL that states them for checking."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from supplyscope.operators import orders
from supplyscope.session import output_path
from supplyscope.sources import fingerprint, store
from supplyscope.sources.tables import ORDER_FACTS, PURCHASE_ORDERS, Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for one input folder: readable tag plus a hash of the full path."""
    clean = data_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return output_path(spark, "datasets", f"{tag}-{digest}")


CURRENT_VERSION = 1


def current_path(spark: SparkSession, data_dir: str) -> str:
    """Where the current orders of exactly this extract file are written."""
    fp = fingerprint.input_fingerprint(spark, data_dir, ("purchase_orders",))
    return f"{dataset_root(spark, data_dir)}/tables/current_snapshot/{fp}-v{CURRENT_VERSION}"


def compute_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.current_orders(tables(spark, data_dir).extract)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders: highest revision per order_id of the extract.

    Scans the snapshot ``purchase_order_load`` wrote for this extract file when
    there is one, instead of shuffling the extract again.
    """
    written = store.read_latest(spark, current_path(spark, data_dir), PURCHASE_ORDERS)
    return compute_current(spark, data_dir) if written is None else written


# Bumped when the definition of order facts changes, so tables written under an
# older definition are not read.
FACTS_VERSION = 1
FACTS_INPUTS = ("purchase_orders", "suppliers", "materials")


def facts_path(spark: SparkSession, data_dir: str) -> str:
    """Where the order facts of exactly these input files are written."""
    fp = fingerprint.input_fingerprint(spark, data_dir, FACTS_INPUTS)
    return f"{dataset_root(spark, data_dir)}/tables/order_facts/{fp}-v{FACTS_VERSION}"


def compute_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts derived from the extract: the latest-revision shuffle plus dimension joins."""
    t = tables(spark, data_dir)
    return orders.enrich_orders(current(spark, data_dir), t.suppliers, t.materials)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts of the current orders.

    When the order facts of these exact input files have been written (by
    ``order_enrichment``), they are scanned instead of re-deriving them, so
    reports do not shuffle the whole extract again.
    """
    written = store.read_latest(spark, facts_path(spark, data_dir), ORDER_FACTS)
    return compute_facts(spark, data_dir) if written is None else written


def facts_with_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return orders.cost_overrun(facts(spark, data_dir), t.suppliers)


# --- SQL statements of the same derivations, used to check the jobs -----------

# Current orders: highest revision per order_id.
CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (_pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC, loaded_at DESC) AS _pick
  FROM purchase_orders) WHERE _pick = 1
"""

# Order facts over the current orders.
ORDER_FACTS_SQL = f"""
SELECT order_id, supplier_id, material_id, quantity, delivered_qty, accepted_qty, rejected_qty,
       order_date, expected_delivery, actual_delivery, delay_days, delayed, partial_delivery,
       quality_issue, backup_used, jit_triggered, unit_price,
       round_even(_transport * 1e2, 0) / 1e2 AS transport_cost,
       round_even(_storage * 1e2, 0) / 1e2 AS storage_cost,
       round_even((accepted_qty * unit_price + _transport + _storage) * 1e2, 0) / 1e2 AS total_cost,
       weather_risk, month, season
FROM (
  SELECT *, delay_days * storage_cost_per_day AS _storage,
         CAST(delay_days > 0 AS INTEGER) AS delayed,
         CAST(delay_days > 5 AS INTEGER) AS backup_used
  FROM (
    SELECT o.order_id, o.supplier_id, o.material_id, o.quantity, o.delivered_qty,
           o.delivered_qty - o.rejected_qty AS accepted_qty, o.rejected_qty, o.order_date,
           o.expected_delivery, o.actual_delivery,
           CAST(CASE WHEN o.actual_delivery IS NULL OR o.expected_delivery IS NULL THEN NULL
                     ELSE greatest(date_diff('day', o.expected_delivery, o.actual_delivery), 0) END AS INTEGER)
             AS delay_days,
           CAST(o.delivered_qty < o.quantity AS INTEGER) AS partial_delivery,
           CAST(o.rejected_qty > 0 AS INTEGER) AS quality_issue,
           CAST(o.quantity <= 300 AS INTEGER) AS jit_triggered,
           o.unit_price, s.distance_km * s.transport_cost_per_km AS _transport, s.storage_cost_per_day,
           [0.10, 0.10, 0.05, 0.05, 0.10, 0.35, 0.40, 0.35, 0.25, 0.15, 0.10, 0.10][month(o.order_date)]
             AS weather_risk,
           CAST(month(o.order_date) AS INTEGER) AS month,
           CASE WHEN month(o.order_date) >= 10 THEN 'Peak' ELSE 'Normal' END AS season
    FROM ({CURRENT_ORDERS_SQL}) o
    JOIN suppliers s ON o.supplier_id = s.supplier_id
    JOIN materials m ON o.material_id = m.material_id))
"""


def with_facts(body: str) -> str:
    """A statement over ``cur`` (current orders) and ``facts`` (order facts)."""
    return f"WITH cur AS ({CURRENT_ORDERS_SQL}), facts AS ({ORDER_FACTS_SQL})\n{body}"
