"""Dashboard reports over order facts: KPIs, spend, seasons, demand, filters.

All reports are aggregations Spark computes with partial (map-side)
aggregation, so a supplier or month holding a large share of the orders
costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.functions.calendar import month_label, season
from supplyscope.functions.numeric import money_sum


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0))


def overview_kpis(facts: DataFrame) -> DataFrame:
    """One row of headline KPIs. Open orders count as orders but not as delayed."""
    kpi = facts.agg(
        F.count(F.lit(1)).alias("total_orders"),
        _zero_if_null(F.sum("delayed")).cast("long").alias("delayed_orders"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.coalesce(money_sum(F.col("total_cost")), F.lit(0.0)).alias("total_cost"),
        _zero_if_null(F.sum("partial_delivery")).cast("long").alias("partial_deliveries"),
        _zero_if_null(F.sum("quality_issue")).cast("long").alias("quality_issues"),
    )
    on_time = F.when(F.col("total_orders") > 0,
                     (F.col("total_orders") - F.col("delayed_orders")) * 100.0 / F.col("total_orders")
                     ).otherwise(F.lit(0.0))
    return kpi.select("total_orders", "delayed_orders", on_time.alias("on_time_pct"), "avg_delay_days",
                      "total_cost", "partial_deliveries", "quality_issues")


def delivery_breakdown(facts: DataFrame) -> DataFrame:
    """Order counts by delivery status; partial and quality rows overlap the first two."""
    k = overview_kpis(facts)
    return k.select(F.inline(F.array(
        F.struct(F.lit("On-Time").alias("status"),
                 (F.col("total_orders") - F.col("delayed_orders")).alias("order_count")),
        F.struct(F.lit("Delayed").alias("status"), F.col("delayed_orders").alias("order_count")),
        F.struct(F.lit("Partial Delivery").alias("status"), F.col("partial_deliveries").alias("order_count")),
        F.struct(F.lit("Quality Issue").alias("status"), F.col("quality_issues").alias("order_count")),
    )))


def monthly_spend(facts: DataFrame) -> DataFrame:
    """Spend per 'yyyy-MM' order month; months without a known cost are absent."""
    return (facts.filter(F.col("total_cost").isNotNull())
            .groupBy(month_label(F.col("order_date")).alias("order_month"))
            .agg(money_sum(F.col("total_cost")).alias("total_cost")))


def season_summary(facts: DataFrame) -> DataFrame:
    """Orders, mean cost, delay rate and spend per season."""
    return (facts.groupBy("season")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("total_cost").alias("avg_cost"),
                 F.avg("delayed").alias("delay_rate"),
                 F.coalesce(money_sum(F.col("total_cost")), F.lit(0.0)).alias("total_cost")))


def with_names(facts: DataFrame, suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """Facts with supplier_name and material_name attached (inner joins on ids)."""
    return (facts.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")
            .join(materials.select("material_id", "material_name"), "material_id", "inner"))


def supplier_cost_components(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Mean unit price, transport and storage cost per supplier name as stored."""
    named = facts.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")
    return (named.groupBy("supplier_name")
            .agg(F.avg("unit_price").alias("unit_cost"),
                 F.avg("transport_cost").alias("transport"),
                 F.avg("storage_cost").alias("storage")))


def material_quantity(facts: DataFrame, materials: DataFrame) -> DataFrame:
    """Ordered quantity per material name, negative and zero quantities included."""
    named = facts.join(materials.select("material_id", "material_name"), "material_id", "inner")
    return named.groupBy("material_name").agg(F.sum("quantity").alias("quantity"))


def demand_history(current: DataFrame, materials: DataFrame) -> DataFrame:
    """Ordered quantity per order month and material name."""
    named = current.join(materials.select("material_id", "material_name"), "material_id", "inner")
    return (named.groupBy(month_label(F.col("order_date")).alias("order_month"), "material_name")
            .agg(F.sum("quantity").alias("quantity")))


def season_demand(current: DataFrame, materials: DataFrame) -> DataFrame:
    """Ordered quantity per season and material name."""
    named = current.join(materials.select("material_id", "material_name"), "material_id", "inner")
    return (named.groupBy(season(F.month("order_date")).alias("season"), "material_name")
            .agg(F.sum("quantity").alias("quantity")))


def filter_orders(named_facts: DataFrame, supplier_names: DataFrame, material_names: DataFrame,
                  start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Facts whose supplier name and material name are both in the chosen lists.

    The lists are DataFrames with one column, ``supplier_name`` and
    ``material_name``; an empty list matches nothing. The inclusive date range
    applies only when both ends are given. Semi joins keep each fact once even
    when the lists repeat a name.
    """
    out = (named_facts.join(supplier_names.select("supplier_name"), "supplier_name", "left_semi")
           .join(material_names.select("material_name"), "material_name", "left_semi"))
    if start is not None and end is not None:
        out = out.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    return out


LISTING_COLUMNS = ["order_id", "supplier_name", "material_name", "quantity", "order_date",
                   "expected_delivery", "actual_delivery", "delay_days", "delayed", "partial_delivery",
                   "quality_issue", "unit_price", "transport_cost", "storage_cost", "total_cost", "season"]


def order_listing(named_facts: DataFrame) -> DataFrame:
    """The sixteen-column order list shown to buyers."""
    return named_facts.select(*LISTING_COLUMNS)


def filter_domains(current: DataFrame, suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """Selectable filter values: supplier names, material names, first and last order date."""
    sup = suppliers.select(F.lit("supplier").alias("domain"), F.col("supplier_name").alias("value")).distinct()
    mat = materials.select(F.lit("material").alias("domain"), F.col("material_name").alias("value")).distinct()
    names = sup.unionByName(mat).withColumn("date_value", F.lit(None).cast("date"))
    span = current.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    dates = span.select(F.inline(F.array(
        F.struct(F.lit("order_date").alias("domain"), F.lit("first").alias("value"),
                 F.col("first").alias("date_value")),
        F.struct(F.lit("order_date").alias("domain"), F.lit("last").alias("value"),
                 F.col("last").alias("date_value")),
    )))
    return names.unionByName(dates)


ORDER_DETAIL_COLUMNS = ["order_id", "order_date", "season", "supplier_name", "location", "material_name",
                        "category", "quantity", "accepted_qty", "rejected_qty", "delay_days", "delayed",
                        "partial_delivery", "quality_issue", "total_cost", "unit_price", "transport_cost",
                        "storage_cost"]


def order_details(facts: DataFrame, suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """Facts with supplier and material attributes: the order details view."""
    return (facts.join(suppliers.select("supplier_id", "supplier_name", "location"), "supplier_id", "inner")
            .join(materials.select("material_id", "material_name", "category"), "material_id", "inner")
            .select(*ORDER_DETAIL_COLUMNS))


FLAG_METRICS = ["delayed_orders", "partial_deliveries", "quality_issues", "backup_used", "jit_triggered"]


def dataset_profile(facts: DataFrame, suppliers: DataFrame, materials: DataFrame,
                    inventory: DataFrame) -> DataFrame:
    """Row counts, flag totals and season counts as (metric, value) rows."""
    f = facts.agg(
        F.count(F.lit(1)).alias("orders"),
        _zero_if_null(F.sum("delayed")).cast("long").alias("delayed_orders"),
        _zero_if_null(F.sum("partial_delivery")).cast("long").alias("partial_deliveries"),
        _zero_if_null(F.sum("quality_issue")).cast("long").alias("quality_issues"),
        _zero_if_null(F.sum("backup_used")).cast("long").alias("backup_used"),
        _zero_if_null(F.sum("jit_triggered")).cast("long").alias("jit_triggered"),
        F.count_if(F.col("season") == "Peak").alias("peak_orders"),
        F.count_if(F.col("season") == "Normal").alias("normal_orders"),
    )
    metrics = ["orders", *FLAG_METRICS, "peak_orders", "normal_orders"]
    fact_rows = f.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics])))
    dims = [(name, df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
        F.lit(name).alias("metric"), "value"))
        for name, df in (("suppliers", suppliers), ("materials", materials), ("inventory", inventory))]
    out = fact_rows
    for _, d in dims:
        out = out.unionByName(d)
    return out


def spend_pivot(facts: DataFrame, suppliers: DataFrame, months: list[str]) -> DataFrame:
    """Supplier name x order month spend matrix, months as columns, gaps as 0.

    ``months`` fixes the columns (and spares Spark a pass to find them).
    """
    named = (facts.filter(F.col("total_cost").isNotNull())
             .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")
             .withColumn("order_month", month_label(F.col("order_date"))))
    wide = (named.groupBy("supplier_name").pivot("order_month", months)
            .agg(F.sum(F.col("total_cost").cast("decimal(38,2)"))))
    return wide.select("supplier_name", *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in months])


def spend_months(facts: DataFrame) -> list[str]:
    """The order months with a known cost, sorted: at most one per calendar month of history."""
    rows = (facts.filter(F.col("total_cost").isNotNull())
            .select(month_label(F.col("order_date")).alias("m")).distinct().orderBy("m").collect())
    return [r.m for r in rows]
