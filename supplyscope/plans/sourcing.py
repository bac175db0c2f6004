"""What-if sourcing jobs over the sourcing_requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscope.operators import sourcing as so
from supplyscope.plans.common import dataset_root, tables
from supplyscope.plans.scorecard import supplier_stats, with_stats
from supplyscope.session import checkpointed
from supplyscope.sources import store


def _requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return so.requests_of(tables(spark, data_dir).sourcing_requests, kind)


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.cost_breakdown(_requests(spark, data_dir, "cost"), tables(spark, data_dir).suppliers)


# Cost parts and shares per cost question (explanation column left out).
COST_BREAKDOWN_PARTS_SQL = """
WITH j AS (
  SELECT r.scenario_id, r.supplier_id, r.quantity, r.quantity * s.price_per_unit AS u,
         s.distance_km * s.transport_cost_per_km AS t,
         coalesce(r.avg_delay_days, 2.0) * s.storage_cost_per_day AS st
  FROM sourcing_requests r JOIN suppliers s USING (supplier_id) WHERE r.request_type = 'cost')
SELECT scenario_id, supplier_id, quantity, round_even(u * 1e2, 0) / 1e2 AS unit_cost,
       round_even(t * 1e2, 0) / 1e2 AS transport_cost, round_even(st * 1e2, 0) / 1e2 AS storage_cost,
       round_even((u + t + st) * 1e2, 0) / 1e2 AS total,
       round_even(CASE WHEN u + t + st = 0 THEN NULL ELSE u * 100.0 / (u + t + st) END * 1e1, 0) / 1e1 AS unit_pct,
       round_even(CASE WHEN u + t + st = 0 THEN NULL ELSE t * 100.0 / (u + t + st) END * 1e1, 0) / 1e1 AS transport_pct,
       round_even(CASE WHEN u + t + st = 0 THEN NULL ELSE st * 100.0 / (u + t + st) END * 1e1, 0) / 1e1 AS storage_pct
FROM j
"""


def backup_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.backup_suppliers(_requests(spark, data_dir, "delay"), supplier_stats(spark, data_dir))


# Four healthiest other suppliers per delay question.
BACKUP_SUPPLIERS_SQL = with_stats("""
SELECT scenario_id, CAST(backup_rank AS INTEGER) AS backup_rank, supplier_id, supplier_name, health_score, grade,
       available_stock, delay_rate
FROM (SELECT r.scenario_id, st.*, row_number() OVER (PARTITION BY r.scenario_id
             ORDER BY st.health_score DESC, st.supplier_id) AS backup_rank
      FROM sourcing_requests r JOIN stats st ON st.supplier_id <> r.supplier_id
      WHERE r.request_type = 'delay' AND r.supplier_id IS NOT NULL AND st.health_score IS NOT NULL)
WHERE backup_rank <= 4
""")


_ALTERNATIVES = """
, alt AS (
  SELECT r.scenario_id, r.quantity, st.supplier_id, s.supplier_name, st.health_score, st.grade, st.delay_rate,
         s.available_stock
  FROM sourcing_requests r JOIN stats st ON r.supplier_id IS NULL OR st.supplier_id <> r.supplier_id
  JOIN suppliers s ON s.supplier_id = st.supplier_id
  WHERE r.request_type = 'failure')
"""


def viable_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return so.viable_alternatives(_requests(spark, data_dir, "failure"), supplier_stats(spark, data_dir), t.suppliers)


# Up to three healthiest alternatives with enough stock, by brute force over all pairs.
VIABLE_ALTERNATIVES_SQL = with_stats(_ALTERNATIVES + """
SELECT scenario_id, CAST(alt_rank AS INTEGER) AS alt_rank, supplier_id, supplier_name, health_score, grade,
       available_stock, delay_rate
FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY health_score DESC, supplier_id) AS alt_rank
      FROM alt WHERE available_stock >= quantity AND health_score IS NOT NULL)
WHERE alt_rank <= 3
""")


def order_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return so.order_split(_requests(spark, data_dir, "failure"), supplier_stats(spark, data_dir), t.suppliers)


_SPLIT = """
, walk AS (
  SELECT *, coalesce(sum(coalesce(available_stock, 0)) OVER (PARTITION BY scenario_id
            ORDER BY health_score DESC NULLS LAST, supplier_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS prior,
         row_number() OVER (PARTITION BY scenario_id ORDER BY health_score DESC NULLS LAST, supplier_id) AS split_rank
  FROM alt),
split AS (
  SELECT scenario_id, CAST(split_rank AS INTEGER) AS split_rank, supplier_id, supplier_name, available_stock,
         CAST(least(coalesce(available_stock, 0), quantity - prior) AS BIGINT) AS take
  FROM walk WHERE prior < quantity)
"""

def _with_split(body: str) -> str:
    """A statement over ``alt`` (every other scored supplier per failure) and ``split``."""
    return with_stats(_ALTERNATIVES + _SPLIT + body)


# Greedy split by brute force: a running stock sum per question over all pairs.
ORDER_SPLIT_SQL = _with_split("SELECT * FROM split")


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units covered by the split of each question and whether that is all of them."""
    summary = so.split_summary(_requests(spark, data_dir, "failure"), supplier_stats(spark, data_dir),
                               tables(spark, data_dir).suppliers)
    return summary.drop("split_suppliers")


_COVERAGE = """
, cov AS (
  SELECT r.scenario_id, r.quantity, CAST(coalesce(sum(sp.take), 0) AS BIGINT) AS covered_units,
         coalesce(sum(sp.take), 0) = r.quantity AS fully_covered
  FROM sourcing_requests r LEFT JOIN split sp USING (scenario_id)
  WHERE r.request_type = 'failure' GROUP BY r.scenario_id, r.quantity)
"""

# Units covered by the greedy split.
SPLIT_COVERAGE_SQL = _with_split(_COVERAGE + "SELECT * FROM cov")


def supplier_failure_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    failures = _requests(spark, data_dir, "failure")
    # Both halves of the plan read the scorecard; compute it once.
    stats = checkpointed(supplier_stats(spark, data_dir))
    return so.supplier_failure_plan(failures, so.viable_alternatives(failures, stats, t.suppliers),
                                    so.split_summary(failures, stats, t.suppliers))


def supplier_failure_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the supplier-failure plan table and return it."""
    path = dataset_root(spark, data_dir) + "/tables/supplier_failure_plan"
    return store.replace_table(supplier_failure_plan_rows(spark, data_dir), path)


# One row per failure question.
SUPPLIER_FAILURE_PLAN_SQL = _with_split(_COVERAGE + """
, via AS (
  SELECT scenario_id, alt_rank, supplier_id
  FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY health_score DESC, supplier_id) AS alt_rank
        FROM alt WHERE available_stock >= quantity AND health_score IS NOT NULL) WHERE alt_rank <= 3)
SELECT r.scenario_id, r.supplier_id AS failed_supplier_id, r.quantity,
       (SELECT supplier_id FROM via WHERE via.scenario_id = r.scenario_id AND alt_rank = 1) AS best_alternative_id,
       CAST((SELECT count(*) FROM via WHERE via.scenario_id = r.scenario_id) AS INTEGER) AS viable_count,
       CAST((SELECT count(*) FROM split WHERE split.scenario_id = r.scenario_id AND take > 0) AS INTEGER)
         AS split_suppliers,
       cov.covered_units, cov.fully_covered
FROM sourcing_requests r JOIN cov USING (scenario_id) WHERE r.request_type = 'failure'
""")


def unresolved_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return so.unresolved_request_keys(t.sourcing_requests, t.suppliers, t.materials)


# Requests whose supplier or material does not resolve.
UNRESOLVED_REQUEST_KEYS_SQL = """
SELECT scenario_id, 'supplier' AS key_kind, supplier_id AS key_value, request_type FROM sourcing_requests
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
UNION ALL
SELECT scenario_id, 'material', material_id, request_type FROM sourcing_requests
WHERE material_id IS NOT NULL AND material_id NOT IN (SELECT material_id FROM materials)
UNION ALL
SELECT scenario_id, 'supplier', NULL, request_type FROM sourcing_requests
WHERE supplier_id IS NULL AND request_type IN ('delay', 'overrun', 'failure', 'cost')
UNION ALL
SELECT scenario_id, 'material', NULL, request_type FROM sourcing_requests
WHERE material_id IS NULL AND request_type = 'recommend'
"""
