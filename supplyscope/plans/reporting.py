"""Dashboard report jobs over order facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.operators import reports
from supplyscope.plans.common import current, facts, tables, with_facts

# The dashboard's example filter: names of suppliers at least this reliable,
# names of materials in this category, and an order-date range.
FILTER_MIN_RELIABILITY = 0.80
FILTER_CATEGORY = "Electronics"
FILTER_START, FILTER_END = dt.date(2024, 7, 1), dt.date(2024, 12, 31)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_kpis(facts(spark, data_dir))


_KPI_SELECT = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(delayed), 0) AS BIGINT) AS delayed_orders,
       CASE WHEN count(*) > 0 THEN (count(*) - coalesce(sum(delayed), 0)) * 100.0 / count(*) ELSE 0.0 END
         AS on_time_pct,
       avg(delay_days) AS avg_delay_days,
       coalesce(CAST(sum(CAST(total_cost AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_cost,
       CAST(coalesce(sum(partial_delivery), 0) AS BIGINT) AS partial_deliveries,
       CAST(coalesce(sum(quality_issue), 0) AS BIGINT) AS quality_issues
"""

# Headline KPIs over all order facts.
OVERVIEW_KPIS_SQL = with_facts(_KPI_SELECT + "FROM facts")


def delivery_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_breakdown(facts(spark, data_dir))


# Order counts by delivery status.
DELIVERY_BREAKDOWN_SQL = with_facts("""
, k AS (SELECT count(*) AS n, coalesce(sum(delayed), 0) AS d, coalesce(sum(partial_delivery), 0) AS p,
               coalesce(sum(quality_issue), 0) AS q FROM facts)
SELECT 'On-Time' AS status, CAST(n - d AS BIGINT) AS order_count FROM k
UNION ALL SELECT 'Delayed', CAST(d AS BIGINT) FROM k
UNION ALL SELECT 'Partial Delivery', CAST(p AS BIGINT) FROM k
UNION ALL SELECT 'Quality Issue', CAST(q AS BIGINT) FROM k
""")


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_spend(facts(spark, data_dir))


# Spend per order month.
MONTHLY_SPEND_SQL = with_facts("""
SELECT strftime(order_date, '%Y-%m') AS order_month,
       CAST(sum(CAST(total_cost AS DECIMAL(38,2))) AS DOUBLE) AS total_cost
FROM facts WHERE total_cost IS NOT NULL GROUP BY 1
""")


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_summary(facts(spark, data_dir))


# Orders, mean cost, delay rate and spend per season.
SEASON_SUMMARY_SQL = with_facts("""
SELECT season, CAST(count(*) AS BIGINT) AS orders, avg(total_cost) AS avg_cost, avg(delayed) AS delay_rate,
       coalesce(CAST(sum(CAST(total_cost AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_cost
FROM facts GROUP BY season
""")


def supplier_cost_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_cost_components(facts(spark, data_dir), tables(spark, data_dir).suppliers)


# Mean unit price, transport and storage cost per supplier name.
SUPPLIER_COST_COMPONENTS_SQL = with_facts("""
SELECT s.supplier_name, avg(f.unit_price) AS unit_cost, avg(f.transport_cost) AS transport,
       avg(f.storage_cost) AS storage
FROM facts f JOIN suppliers s USING (supplier_id) GROUP BY s.supplier_name
""")


def material_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.material_quantity(facts(spark, data_dir), tables(spark, data_dir).materials)


# Ordered quantity per material name.
MATERIAL_QUANTITY_SQL = with_facts("""
SELECT m.material_name, CAST(sum(f.quantity) AS BIGINT) AS quantity
FROM facts f JOIN materials m USING (material_id) GROUP BY m.material_name
""")


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_history(current(spark, data_dir), tables(spark, data_dir).materials)


# Ordered quantity per order month and material name over current orders.
DEMAND_HISTORY_SQL = with_facts("""
SELECT strftime(c.order_date, '%Y-%m') AS order_month, m.material_name, CAST(sum(c.quantity) AS BIGINT) AS quantity
FROM cur c JOIN materials m USING (material_id) GROUP BY 1, 2
""")


def season_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_demand(current(spark, data_dir), tables(spark, data_dir).materials)


# Ordered quantity per season and material name over current orders.
SEASON_DEMAND_SQL = with_facts("""
SELECT CASE WHEN month(c.order_date) >= 10 THEN 'Peak' ELSE 'Normal' END AS season, m.material_name,
       CAST(sum(c.quantity) AS BIGINT) AS quantity
FROM cur c JOIN materials m USING (material_id) GROUP BY 1, 2
""")


def _dashboard_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    named = reports.with_names(facts(spark, data_dir), t.suppliers, t.materials)
    sup_names = t.suppliers.filter(F.col("reliability_score") >= FILTER_MIN_RELIABILITY).select("supplier_name")
    mat_names = t.materials.filter(F.col("category") == FILTER_CATEGORY).select("material_name")
    return reports.filter_orders(named, sup_names, mat_names, FILTER_START, FILTER_END)


def filtered_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview KPIs over the dashboard's example filter."""
    return reports.overview_kpis(_dashboard_filtered(spark, data_dir))


_FILTERED = """
, named AS (
  SELECT f.*, s.supplier_name, m.material_name
  FROM facts f JOIN suppliers s USING (supplier_id) JOIN materials m USING (material_id)
  WHERE s.supplier_name IN (SELECT supplier_name FROM suppliers WHERE reliability_score >= 0.80)
    AND m.material_name IN (SELECT material_name FROM materials WHERE category = 'Electronics')
    AND f.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31')
"""

# Overview KPIs over the example filter.
FILTERED_OVERVIEW_SQL = with_facts(_FILTERED + _KPI_SELECT + "FROM named")


def filtered_order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_listing(_dashboard_filtered(spark, data_dir))


# The sixteen-column order list under the example filter.
FILTERED_ORDER_LISTING_SQL = with_facts(_FILTERED + "SELECT " + ", ".join(reports.LISTING_COLUMNS) + " FROM named")


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return reports.filter_domains(current(spark, data_dir), t.suppliers, t.materials)


# Filter values: names and the order-date span.
FILTER_DOMAINS_SQL = with_facts("""
SELECT DISTINCT 'supplier' AS domain, supplier_name AS value, CAST(NULL AS DATE) AS date_value FROM suppliers
UNION ALL SELECT DISTINCT 'material', material_name, CAST(NULL AS DATE) FROM materials
UNION ALL SELECT 'order_date', 'first', min(order_date) FROM cur
UNION ALL SELECT 'order_date', 'last', max(order_date) FROM cur
""")


def order_details_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return reports.order_details(facts(spark, data_dir), t.suppliers, t.materials)


# Eighteen-column order details.
ORDER_DETAILS_VIEW_SQL = with_facts("""
SELECT f.order_id, f.order_date, f.season, s.supplier_name, s.location, m.material_name, m.category,
       f.quantity, f.accepted_qty, f.rejected_qty, f.delay_days, f.delayed, f.partial_delivery,
       f.quality_issue, f.total_cost, f.unit_price, f.transport_cost, f.storage_cost
FROM facts f JOIN suppliers s USING (supplier_id) JOIN materials m USING (material_id)
""")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return reports.dataset_profile(facts(spark, data_dir), t.suppliers, t.materials, t.inventory)


# Row counts, flag totals and season counts.
DATASET_PROFILE_SQL = with_facts("""
SELECT 'orders' AS metric, CAST(count(*) AS BIGINT) AS value FROM facts
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'materials', count(*) FROM materials
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'delayed_orders', coalesce(sum(delayed), 0) FROM facts
UNION ALL SELECT 'partial_deliveries', coalesce(sum(partial_delivery), 0) FROM facts
UNION ALL SELECT 'quality_issues', coalesce(sum(quality_issue), 0) FROM facts
UNION ALL SELECT 'backup_used', coalesce(sum(backup_used), 0) FROM facts
UNION ALL SELECT 'jit_triggered', coalesce(sum(jit_triggered), 0) FROM facts
UNION ALL SELECT 'peak_orders', count(*) FILTER (WHERE season = 'Peak') FROM facts
UNION ALL SELECT 'normal_orders', count(*) FILTER (WHERE season = 'Normal') FROM facts
""")


def spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier x month spend matrix with one column per order month."""
    f = facts(spark, data_dir)
    return reports.spend_pivot(f, tables(spark, data_dir).suppliers, reports.spend_months(f))


# Spend per supplier name and order month, the long form of the matrix.
SUPPLIER_MONTH_SPEND_SQL = with_facts("""
SELECT s.supplier_name, strftime(f.order_date, '%Y-%m') AS order_month,
       CAST(sum(CAST(f.total_cost AS DECIMAL(38,2))) AS DOUBLE) AS total_cost
FROM facts f JOIN suppliers s USING (supplier_id) WHERE f.total_cost IS NOT NULL GROUP BY 1, 2
""")
