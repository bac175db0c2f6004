"""Publishing the procurement tables and views, SQL access, previews and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscope.models import registry
from supplyscope.operators import forecast as fc
from supplyscope.operators import orders
from supplyscope.operators import suppliers as sup
from supplyscope.operators.reports import ORDER_DETAIL_COLUMNS
from supplyscope.plans.common import current, dataset_root, facts, tables
from supplyscope.sources import catalog, csv_io
from supplyscope.sources.tables import ORDER_FACTS

TABLES = ("suppliers", "materials", "inventory", "purchase_orders", "supplier_stats", "forecast")
VIEWS = ("v_order_details", "v_supplier_summary", "v_inventory_alert")

# Statements of the three published views.
V_ORDER_DETAILS = (f"SELECT {', '.join(ORDER_DETAIL_COLUMNS)} FROM {{db}}.purchase_orders "
                   "JOIN {db}.suppliers USING (supplier_id) JOIN {db}.materials USING (material_id)")
V_SUPPLIER_SUMMARY = (f"SELECT {', '.join(sup.SUMMARY_COLUMNS)} FROM {{db}}.supplier_stats "
                      "JOIN (SELECT supplier_id, location, distance_km FROM {db}.suppliers) USING (supplier_id)")
V_INVENTORY_ALERT = ("SELECT material_id, material_name, current_stock, reorder_level, daily_consumption, "
                     "try_divide(CAST(current_stock AS DOUBLE), CAST(daily_consumption AS DOUBLE)) AS days_remaining, "
                     "CASE WHEN current_stock IS NULL THEN NULL WHEN current_stock < reorder_level THEN 'CRITICAL' "
                     "WHEN current_stock < 1.2 * reorder_level THEN 'WARNING' ELSE 'OK' END AS alert_status "
                     "FROM (SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY counted_at DESC) AS _pick "
                     "FROM {db}.inventory) WHERE _pick = 1")


INPUT_PROPERTY = "supplyscope.input"
PUBLISHED_INPUTS = ("purchase_orders", "suppliers", "materials", "inventory")


def publish(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE) -> None:
    """Derive the scorecard and forecast first, then replace six tables and three views.

    The fingerprint of the input files is recorded as a property of the
    published order table, so later readers can tell whether it is current.
    """
    t = tables(spark, data_dir)
    order_facts = facts(spark, data_dir)
    stats = sup.supplier_stats(orders.delivered(orders.cost_overrun(order_facts, t.suppliers)), t.suppliers)
    forecast = fc.demand_forecast(fc.monthly_demand(current(spark, data_dir)))
    root = dataset_root(spark, data_dir) + "/published"
    for name, df in (("suppliers", t.suppliers), ("materials", t.materials), ("inventory", t.inventory),
                     ("purchase_orders", order_facts), ("supplier_stats", stats), ("forecast", forecast)):
        catalog.publish_table(spark, df, database, name, f"{root}/{name}")
    for name, text in (("v_order_details", V_ORDER_DETAILS), ("v_supplier_summary", V_SUPPLIER_SUMMARY),
                       ("v_inventory_alert", V_INVENTORY_ALERT)):
        catalog.publish_view(spark, database, name, text.format(db=database))
    fp = registry.input_fingerprint(spark, data_dir, PUBLISHED_INPUTS)
    spark.sql(f"ALTER TABLE {database}.purchase_orders SET TBLPROPERTIES ('{INPUT_PROPERTY}' = '{fp}')")


def is_published(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE) -> bool:
    """Whether all nine relations exist and were published from the current input files."""
    names = [*TABLES, *VIEWS]
    if not all(spark.catalog.tableExists(f"{database}.{n}") for n in names):
        return False
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {database}.purchase_orders").collect()}
    return props.get(INPUT_PROPERTY) == registry.input_fingerprint(spark, data_dir, PUBLISHED_INPUTS)


def tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables and views and report each relation's row count."""
    publish(spark, data_dir)
    return catalog.relation_counts(spark, catalog.DEFAULT_DATABASE,
                                   [(n, "table") for n in TABLES] + [(n, "view") for n in VIEWS])


def list_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published tables and views with their columns; publishes first when they are missing or outdated."""
    if not is_published(spark, data_dir):
        publish(spark, data_dir)
    return catalog.list_relations(spark, (*TABLES, *VIEWS))


# The question the SQL page asks before the user types one: suppliers by health.
DEFAULT_AD_HOC_SQL = ("SELECT supplier_id, supplier_name, health_score, grade FROM supplier_stats "
                      "ORDER BY health_score DESC, supplier_id")


def ad_hoc_sql(spark: SparkSession, data_dir: str, text: str = DEFAULT_AD_HOC_SQL) -> DataFrame:
    """Run SQL text against the dataset's published tables and views.

    Publishes first only when the relations are missing or were published
    from other input files; otherwise the query just reads them.
    """
    if not is_published(spark, data_dir):
        publish(spark, data_dir)
    return catalog.run_sql(spark, text)


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First n suppliers by supplier_id, for browsing."""
    return catalog.preview(tables(spark, data_dir).suppliers, "supplier_id", n)


# Twenty suppliers with the smallest ids.
TABLE_PREVIEW_SQL = ("SELECT CAST(row_number() OVER (ORDER BY supplier_id) AS INTEGER) AS preview_rank, * "
                     "FROM (SELECT * FROM suppliers ORDER BY supplier_id LIMIT 20)")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export order facts as a headered CSV folder and read it back with the declared schema."""
    path = dataset_root(spark, data_dir) + "/export/order_facts_csv"
    csv_io.write_csv(facts(spark, data_dir), path)
    return csv_io.read_csv(spark, path, ORDER_FACTS)
