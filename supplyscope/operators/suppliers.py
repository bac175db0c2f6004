"""Supplier scorecard: delivery statistics, health score, grade and reports.

The scorecard has one row per supplier with delivered orders, so everything
after ``supplier_stats`` works on a dimension-sized table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.numeric import money_sum, round_half_even, safe_ratio
from supplyscope.operators.ranking import global_row_number
from supplyscope.session import checkpointed

# Health score weights (points out of 100).
HEALTH_WEIGHTS = {"reliability": 30.0, "on_time": 25.0, "geopolitical": 15.0, "strike": 10.0,
                  "quality": 15.0, "cost": 5.0}

# Grade bands on the rounded health score: lower bound and label, best first.
GRADES = ((80.0, "A - Low Risk"), (65.0, "B - Medium Risk"), (50.0, "C - High Risk"))
LOWEST_GRADE = "D - Very High Risk"

SUPPLIER_ATTRIBUTES = ["supplier_name", "reliability_score", "geopolitical_risk", "strike_risk",
                       "available_stock", "quality_score"]

STATS_COLUMNS = ["supplier_id", "total_orders", "delayed_orders", "avg_delay_days", "avg_total_cost",
                 "partial_deliveries", "quality_issues", "backup_activations", "avg_overrun",
                 *SUPPLIER_ATTRIBUTES, "delay_rate", "partial_rate", "quality_issue_rate",
                 "health_score", "grade"]


def delivery_stats(delivered_facts: DataFrame) -> DataFrame:
    """Per supplier_id: order count, flag sums and means over delivered facts.

    ``delivered_facts`` must carry ``cost_overrun``. A supplier holding a
    large share of the orders is aggregated map-side like any other.
    """
    agg = delivered_facts.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("delayed").cast("long").alias("delayed_orders"),
        F.avg("delay_days").alias("avg_delay_days"),
        (money_sum(F.col("total_cost")) / F.count("total_cost")).alias("avg_total_cost"),
        F.sum("partial_delivery").cast("long").alias("partial_deliveries"),
        F.sum("quality_issue").cast("long").alias("quality_issues"),
        F.sum("backup_used").cast("long").alias("backup_activations"),
        F.avg("cost_overrun").alias("avg_overrun"),
    )
    return agg


def supplier_stats(delivered_facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Delivery statistics joined to supplier attributes, with rates, health and grade."""
    attrs = suppliers.select("supplier_id", *SUPPLIER_ATTRIBUTES)
    stats = (delivery_stats(delivered_facts).join(attrs, "supplier_id", "inner")
             .withColumn("delay_rate", safe_ratio(F.col("delayed_orders"), F.col("total_orders")))
             .withColumn("partial_rate", safe_ratio(F.col("partial_deliveries"), F.col("total_orders")))
             .withColumn("quality_issue_rate", safe_ratio(F.col("quality_issues"), F.col("total_orders"))))
    return supplier_grade(supplier_health(stats)).select(*STATS_COLUMNS)


def supplier_health(stats: DataFrame) -> DataFrame:
    """Add ``health_score`` (0..100, rounded half-even to 2 places).

    The cost term compares each supplier's mean overrun with M, the largest
    mean overrun plus one; it is clipped to 0..1 and is 0 when M is 0. M is a
    one-row aggregate joined back to every supplier.
    """
    m = stats.agg((F.max("avg_overrun") + F.lit(1.0)).alias("_m"))
    w = HEALTH_WEIGHTS
    cost_term = F.when(F.col("_m") == 0, F.lit(0.0)).otherwise(
        F.least(F.greatest(1 - F.try_divide(F.col("avg_overrun"), F.col("_m")), F.lit(0.0)), F.lit(1.0)))
    cost_term = F.when(F.col("avg_overrun").isNull() | F.col("_m").isNull(), F.lit(None)).otherwise(cost_term)
    raw = (w["reliability"] * F.col("reliability_score")
           + w["on_time"] * (1 - F.col("delay_rate"))
           + w["geopolitical"] * (1 - F.col("geopolitical_risk"))
           + w["strike"] * (1 - F.col("strike_risk"))
           + w["quality"] * F.col("quality_score")
           + w["cost"] * cost_term)
    return (stats.join(F.broadcast(m), how="inner")
            .withColumn("health_score", round_half_even(raw, 2))
            .drop("_m"))


def grade_of(score: Column) -> Column:
    """Risk grade of a health score; null score gives a null grade."""
    expr = F.when(score.isNull(), F.lit(None))
    for bound, label in GRADES:
        expr = expr.when(score >= bound, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def supplier_grade(stats: DataFrame) -> DataFrame:
    return stats.withColumn("grade", grade_of(F.col("health_score")))


COMPARISON_COLUMNS = ["supplier_id", "supplier_name", "health_score", "grade", "delay_rate", "partial_rate",
                      "quality_issue_rate", "avg_delay_days", "avg_total_cost", "available_stock",
                      "backup_activations"]


def supplier_comparison(stats: DataFrame) -> DataFrame:
    """The scorecard columns shown to buyers."""
    return stats.select(*COMPARISON_COLUMNS)


def high_risk_suppliers(stats: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Suppliers whose delay rate is strictly above ``threshold``."""
    return (stats.filter(F.col("delay_rate") > F.lit(threshold))
            .select("supplier_id", "supplier_name", "delay_rate", "health_score", "grade"))


SUMMARY_COLUMNS = ["supplier_name", "health_score", "grade", "delay_rate", "quality_issue_rate", "avg_total_cost",
                   "avg_delay_days", "location", "distance_km", "reliability_score"]


def supplier_summary(stats: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Scorecard figures with location, distance and reliability: the supplier summary view."""
    places = suppliers.select("supplier_id", "location", "distance_km")
    return stats.join(places, "supplier_id", "inner").select(*SUMMARY_COLUMNS)


def supplier_radar(stats: DataFrame) -> DataFrame:
    """Five 0..100 axes per supplier, one row per axis."""
    axes = [("Reliability", 100 * F.col("reliability_score")),
            ("On-Time Rate", 100 * (1 - F.col("delay_rate"))),
            ("Geo Stability", 100 * (1 - F.col("geopolitical_risk"))),
            ("Strike Stability", 100 * (1 - F.col("strike_risk"))),
            ("Quality", 100 * F.col("quality_score"))]
    return stats.select("supplier_id", F.inline(F.array(*[
        F.struct(F.lit(a).alias("axis"), v.cast("double").alias("value")) for a, v in axes])))


# Report card factors: name, maximum points, and verdict thresholds. The card
# weights differ from the health score weights on purpose.
REPORT_MAX_POINTS = {"Reliability Score": 35, "On-Time Delivery Rate": 25, "Geopolitical Stability": 15,
                     "Strike Risk": 15, "Quality Score": 10}


def _verdict(x: Column, cases: list[tuple[Column, str]], otherwise: str) -> Column:
    expr = F.when(x.isNull(), F.lit(None))
    for cond, label in cases:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def supplier_report(stats: DataFrame) -> DataFrame:
    """Five report-card rows per scored supplier: value, points, status and verdict."""
    rel, dr = F.col("reliability_score"), F.col("delay_rate")
    geo, strike, qual = F.col("geopolitical_risk"), F.col("strike_risk"), F.col("quality_score")
    factors = [
        ("Reliability Score", rel, rel,
         _verdict(rel, [(rel > 0.85, "Excellent"), (rel > 0.65, "Needs improvement")], "Poor")),
        ("On-Time Delivery Rate", round_half_even(1 - dr, 3), 1 - dr,
         _verdict(dr, [(dr < 0.2, "Excellent"), (dr < 0.4, "Acceptable")], "Too many delays")),
        ("Geopolitical Stability", round_half_even(1 - geo, 3), 1 - geo,
         _verdict(geo, [(geo < 0.2, "Low risk"), (geo < 0.4, "Medium risk")], "High risk")),
        ("Strike Risk", round_half_even(1 - strike, 3), 1 - strike,
         _verdict(strike, [(strike < 0.1, "Low risk"), (strike < 0.2, "Medium risk")], "High risk")),
        ("Quality Score", qual, qual,
         _verdict(qual, [(qual > 0.88, "High quality"), (qual > 0.72, "Average")], "Low quality")),
    ]
    rows = []
    for name, shown, base, verdict in factors:
        mx = REPORT_MAX_POINTS[name]
        rows.append(F.struct(F.lit(name).alias("factor"), shown.cast("double").alias("value"),
                             round_half_even(F.lit(float(mx)) * base, 2).alias("contribution"),
                             F.lit(mx).alias("max_points"), verdict.alias("verdict")))
    card = stats.select("supplier_id", F.inline(F.array(*rows)))
    share = F.col("contribution") / F.col("max_points")
    status = F.when(share.isNull(), F.lit(None)).when(share >= 0.75, "good").when(share >= 0.5, "warning") \
        .otherwise("poor")
    explanation = F.when(F.col("contribution").isNull(), F.concat(F.col("factor"), F.lit(": no data"))) \
        .otherwise(F.concat(F.col("factor"), F.lit(" "), F.format_number(F.col("value"), 3),
                            F.lit(" earns "), F.format_number(F.col("contribution"), 2),
                            F.lit(" of "), F.col("max_points").cast("string"), F.lit(" points: "),
                            F.col("verdict"), F.lit(".")))
    return card.select("supplier_id", "factor", "value", "contribution", "max_points",
                       status.alias("status"), "verdict", explanation.alias("explanation"))


def supplier_leaderboard(stats: DataFrame) -> DataFrame:
    """Three 1..n rankings: by health, by delay rate, by mean cost, all descending.

    Ties and nulls are broken by supplier_id; nulls sort last. Ranks are
    computed in parallel (see ``ranking``), not in one task.
    """
    # The three rankings each scan the scorecard; a checkpoint computes it once.
    base = stats.select("supplier_id", "supplier_name", "health_score", "delay_rate", "avg_total_cost")
    base = checkpointed(base)
    sid = F.col("supplier_id").asc()
    out = global_row_number(base, [F.col("health_score").desc_nulls_last(), sid], "health_rank")
    out = global_row_number(out, [F.col("delay_rate").desc_nulls_last(), sid], "delay_rank")
    out = global_row_number(out, [F.col("avg_total_cost").desc_nulls_last(), sid], "cost_rank")
    return out.select("supplier_id", "supplier_name", "health_score", "delay_rate", "avg_total_cost",
                      "health_rank", "delay_rank", "cost_rank")


STANDARD_BUFFER_DAYS = 2
KM_PER_LEAD_DAY = 200.0


def lead_time_days(distance_km: Column, buffer_days: int = STANDARD_BUFFER_DAYS) -> Column:
    """Standard lead time: one day per 200 km, truncated, plus a buffer."""
    return (F.floor(distance_km / KM_PER_LEAD_DAY) + buffer_days).cast("int")


def best_supplier(stats: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The one scored supplier with the highest health score (ties: smallest id)."""
    top = (stats.filter(F.col("health_score").isNotNull())
           .select("supplier_id", "supplier_name", "health_score")
           .orderBy(F.col("health_score").desc(), F.col("supplier_id").asc())
           .limit(1))
    return (top.join(suppliers.select("supplier_id", "distance_km"), "supplier_id", "inner")
            .withColumn("lead_time_days", lead_time_days(F.col("distance_km")))
            .select("supplier_id", "supplier_name", "health_score", "distance_km", "lead_time_days"))


TREND_MONTHS = 3


def delay_trend(facts: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Each supplier's delay rate over the last ``months`` calendar months against those before, month by month.

    Months without deliveries add nothing but still count as months. Every order weighs the same.
    """
    monthly = facts.filter("delayed is not null").groupBy(
        "supplier_id", F.date_format("order_date", "yyyy-MM").alias("order_month"),
        (12 * F.year("order_date") + F.month("order_date")).alias("_month")).agg(
        F.count("*").alias("delivered_orders"), F.sum("delayed").alias("delayed_orders"))
    line = Window.partitionBy("supplier_id").orderBy("_month")

    def rate(first: int, last: int) -> Column:
        span = line.rangeBetween(first, last)
        return F.try_divide(F.sum("delayed_orders").over(span), F.sum("delivered_orders").over(span))

    return monthly.withColumn("recent_delay_rate", rate(1 - months, 0)).withColumn(
        "earlier_delay_rate", rate(1 - 2 * months, -months)).withColumn(
        "rate_change", F.col("recent_delay_rate") - F.col("earlier_delay_rate")).drop("_month")


def overrun_drivers(facts_with_overrun: DataFrame, suppliers: DataFrame) -> DataFrame:
    """What each supplier's cost overrun consists of: invoiced prices, missing and rejected units, storage."""
    price = F.col("price_per_unit")
    rows = facts_with_overrun.filter("cost_overrun is not null").join(suppliers.select("supplier_id", "price_per_unit"), "supplier_id")
    return rows.groupBy("supplier_id").agg(
        F.count("*").alias("orders"), F.sum("cost_overrun").alias("total_overrun"),
        F.sum(F.col("accepted_qty") * (F.col("unit_price") - price)).alias("price_effect"),
        F.sum((F.col("delivered_qty") - F.col("quantity")) * price).alias("short_delivery_effect"),
        F.sum(-F.col("rejected_qty") * price).alias("rejection_effect"), F.sum("storage_cost").alias("storage_effect"))
