"""Supplier scorecard jobs: statistics, health, grade and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscope.operators import suppliers as sup
from supplyscope.operators.orders import delivered
from supplyscope.plans.common import dataset_root, facts, facts_with_overrun, tables, with_facts
from supplyscope.sources import store


def supplier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard rows computed from the order extract (not persisted)."""
    t = tables(spark, data_dir)
    return sup.supplier_stats(delivered(facts_with_overrun(spark, data_dir)), t.suppliers)


def supplier_stats_path(spark: SparkSession, data_dir: str) -> str:
    return dataset_root(spark, data_dir) + "/tables/supplier_stats"


def supplier_scorecard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the scorecard and replace the supplier_stats table; return the table."""
    path = supplier_stats_path(spark, data_dir)
    return store.replace_table(supplier_stats(spark, data_dir), path)


# Scorecard CTEs ending in ``stats``: delivery statistics, rates, health score and grade per supplier.
_STATS_CTES = """
, d AS (
  SELECT f.*, f.total_cost - (f.quantity * s.price_per_unit + f.transport_cost) AS cost_overrun
  FROM facts f JOIN suppliers s USING (supplier_id) WHERE f.actual_delivery IS NOT NULL),
a AS (
  SELECT supplier_id, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(delayed) AS BIGINT) AS delayed_orders,
         avg(delay_days) AS avg_delay_days,
         CAST(sum(CAST(total_cost AS DECIMAL(38,2))) AS DOUBLE) / count(total_cost) AS avg_total_cost,
         CAST(sum(partial_delivery) AS BIGINT) AS partial_deliveries,
         CAST(sum(quality_issue) AS BIGINT) AS quality_issues,
         CAST(sum(backup_used) AS BIGINT) AS backup_activations, avg(cost_overrun) AS avg_overrun
  FROM d GROUP BY supplier_id),
b AS (
  SELECT a.*, s.supplier_name, s.reliability_score, s.geopolitical_risk, s.strike_risk, s.available_stock,
         s.quality_score, delayed_orders / total_orders AS delay_rate,
         partial_deliveries / total_orders AS partial_rate, quality_issues / total_orders AS quality_issue_rate
  FROM a JOIN suppliers s USING (supplier_id)),
h AS (
  SELECT b.*, round_even((30 * reliability_score + 25 * (1 - delay_rate) + 15 * (1 - geopolitical_risk)
         + 10 * (1 - strike_risk) + 15 * quality_score
         + 5 * CASE WHEN avg_overrun IS NULL THEN NULL WHEN m.m = 0 THEN 0.0 ELSE least(greatest(1 - avg_overrun / m.m, 0.0), 1.0) END) * 1e2, 0) / 1e2
         AS health_score
  FROM b, (SELECT max(avg_overrun) + 1 AS m FROM b) m),
stats AS (
SELECT supplier_id, total_orders, delayed_orders, avg_delay_days, avg_total_cost, partial_deliveries,
       quality_issues, backup_activations, avg_overrun, supplier_name, reliability_score, geopolitical_risk,
       strike_risk, available_stock, quality_score, delay_rate, partial_rate, quality_issue_rate, health_score,
       CASE WHEN health_score IS NULL THEN NULL WHEN health_score >= 80 THEN 'A - Low Risk'
            WHEN health_score >= 65 THEN 'B - Medium Risk' WHEN health_score >= 50 THEN 'C - High Risk'
            ELSE 'D - Very High Risk' END AS grade
FROM h)
"""


def with_stats(body: str) -> str:
    """A statement over ``facts`` and ``stats`` (the scorecard)."""
    return with_facts(_STATS_CTES + body)


# Scorecard rows.
SUPPLIER_STATS_SQL = with_stats("SELECT * FROM stats")

SUPPLIER_SCORECARD_REFRESH_SQL = SUPPLIER_STATS_SQL


def supplier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.supplier_comparison(supplier_stats(spark, data_dir))


# Ten scorecard columns shown to buyers.
SUPPLIER_COMPARISON_SQL = with_stats("SELECT " + ", ".join(sup.COMPARISON_COLUMNS) + " FROM stats")


def high_risk_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.high_risk_suppliers(supplier_stats(spark, data_dir))


# Suppliers with delay rate above .35.
HIGH_RISK_SUPPLIERS_SQL = with_stats(
    "SELECT supplier_id, supplier_name, delay_rate, health_score, grade FROM stats WHERE delay_rate > 0.35")


def supplier_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.supplier_summary(supplier_stats(spark, data_dir), tables(spark, data_dir).suppliers)


# Scorecard figures with location, distance and reliability.
SUPPLIER_SUMMARY_VIEW_SQL = with_stats("""
SELECT st.supplier_name, st.health_score, st.grade, st.delay_rate, st.quality_issue_rate, st.avg_total_cost,
       st.avg_delay_days, s.location, s.distance_km, s.reliability_score
FROM stats st JOIN suppliers s USING (supplier_id)
""")


def supplier_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.supplier_radar(supplier_stats(spark, data_dir))


# Five radar axes per supplier.
SUPPLIER_RADAR_SQL = with_stats("""
SELECT supplier_id, 'Reliability' AS axis, 100 * reliability_score AS value FROM stats
UNION ALL SELECT supplier_id, 'On-Time Rate', 100 * (1 - delay_rate) FROM stats
UNION ALL SELECT supplier_id, 'Geo Stability', 100 * (1 - geopolitical_risk) FROM stats
UNION ALL SELECT supplier_id, 'Strike Stability', 100 * (1 - strike_risk) FROM stats
UNION ALL SELECT supplier_id, 'Quality', 100 * quality_score FROM stats
""")


def supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.supplier_report(supplier_stats(spark, data_dir))


def supplier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.supplier_leaderboard(supplier_stats(spark, data_dir))


# Health, delay and cost rankings.
SUPPLIER_LEADERBOARD_SQL = with_stats("""
SELECT supplier_id, supplier_name, health_score, delay_rate, avg_total_cost,
       CAST(row_number() OVER (ORDER BY health_score DESC NULLS LAST, supplier_id) AS INTEGER) AS health_rank,
       CAST(row_number() OVER (ORDER BY delay_rate DESC NULLS LAST, supplier_id) AS INTEGER) AS delay_rank,
       CAST(row_number() OVER (ORDER BY avg_total_cost DESC NULLS LAST, supplier_id) AS INTEGER) AS cost_rank
FROM stats
""")


def best_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.best_supplier(supplier_stats(spark, data_dir), tables(spark, data_dir).suppliers)


# The healthiest scored supplier with its lead time.
BEST_SUPPLIER_SQL = with_stats("""
SELECT st.supplier_id, st.supplier_name, st.health_score, s.distance_km,
       CAST(floor(s.distance_km / 200) + 2 AS INTEGER) AS lead_time_days
FROM stats st JOIN suppliers s USING (supplier_id)
WHERE st.health_score IS NOT NULL ORDER BY st.health_score DESC, st.supplier_id LIMIT 1
""")


def supplier_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each supplier's deliveries are getting later, for every month with orders."""
    return sup.delay_trend(facts(spark, data_dir))


# Delay rates of three months and of the three before, by joining each month with all orders in reach.
SUPPLIER_DELAY_TREND_SQL = with_facts("""
, f AS (SELECT supplier_id, delayed, strftime(order_date, '%Y-%m') AS order_month,
               date_diff('month', DATE '2000-01-01', order_date) AS m FROM facts WHERE delayed IS NOT NULL),
own AS (SELECT supplier_id, order_month, m, count(*) AS delivered_orders, CAST(sum(delayed) AS BIGINT) AS delayed_orders
        FROM f GROUP BY ALL),
rates AS (
  SELECT own.supplier_id, own.order_month, any_value(delivered_orders) AS delivered_orders,
         any_value(delayed_orders) AS delayed_orders,
         avg(f.delayed) FILTER (f.m > own.m - 3) AS recent_delay_rate, avg(f.delayed) FILTER (f.m <= own.m - 3) AS earlier_delay_rate
  FROM own JOIN f ON f.supplier_id = own.supplier_id AND f.m BETWEEN own.m - 5 AND own.m GROUP BY own.supplier_id, own.order_month)
SELECT *, recent_delay_rate - earlier_delay_rate AS rate_change FROM rates
""")


def overrun_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each supplier costs more or less than its list price promises."""
    return sup.overrun_drivers(facts_with_overrun(spark, data_dir), tables(spark, data_dir).suppliers)


# Parts of each supplier's overrun.
OVERRUN_DRIVERS_SQL = with_facts("""
SELECT supplier_id, count(*) AS orders, sum(f.total_cost - (f.quantity * p + f.transport_cost)) AS total_overrun,
       sum(accepted_qty * (unit_price - p)) AS price_effect, sum((delivered_qty - quantity) * p) AS short_delivery_effect,
       sum(-rejected_qty * p) AS rejection_effect, sum(storage_cost) AS storage_effect
FROM facts f JOIN (SELECT supplier_id, price_per_unit AS p FROM suppliers) USING (supplier_id)
WHERE f.total_cost - (f.quantity * p + f.transport_cost) IS NOT NULL GROUP BY supplier_id
""")
