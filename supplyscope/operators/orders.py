"""From the raw order extract to order facts.

The extract holds every loaded revision of every order line, batches sent
twice included. ``current_orders`` keeps the highest revision per order;
``validate_extract`` lists rule breaches; ``enrich_orders`` derives the
delivery outcome, fulfilment, landed cost and flags of each current order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.calendar import season, weather_risk
from supplyscope.functions.numeric import round_half_even
from supplyscope.session import checkpointed
from supplyscope.sources.tables import ORDER_FACTS, PURCHASE_ORDERS

PURCHASE_ORDERS_SCHEMA = PURCHASE_ORDERS

EXTRACT_COLUMNS = [f.name for f in PURCHASE_ORDERS.fields]
FACT_COLUMNS = [f.name for f in ORDER_FACTS.fields]

# Days of delay above which the backup supplier is assumed to be called in.
BACKUP_DELAY_DAYS = 5
# Order quantity at or below which the order counts as a just-in-time call-off.
JIT_MAX_QUANTITY = 300


def current_orders(extract: DataFrame) -> DataFrame:
    """One row per order_id: the extract row with the highest revision.

    Rows equal in (order_id, revision) are copies of one another, so any one
    of them stands for the revision; the load time breaks the tie only to keep
    the choice repeatable. The filter on ``row_number() = 1`` lets Spark cut
    each group to its best row before the shuffle (window group limit), and
    one order never holds more than a handful of rows, so no group is hot.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("revision").desc(), F.col("loaded_at").desc())
    return (extract.select(*EXTRACT_COLUMNS)
            .withColumn("_pick", F.row_number().over(w))
            .filter(F.col("_pick") == 1)
            .drop("_pick"))


def _known(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col(key)).distinct().withColumn(flag, F.lit(True))


def order_rule_breaches(extract: DataFrame, suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """Each distinct extract row with ``n_copies`` and the array of rules it breaks (may be empty).

    Identical rows are first counted with a hash aggregate, which combines a
    large group of copies map-side, so the rules run once per distinct row.
    """
    distinct_rows = extract.select(*EXTRACT_COLUMNS).groupBy(*EXTRACT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_copies"))
    tagged = (distinct_rows
              .join(_known(suppliers, "supplier_id", "_s_ok"), "supplier_id", "left")
              .join(_known(materials, "material_id", "_m_ok"), "material_id", "left"))
    q, dq, rq = F.col("quantity"), F.col("delivered_qty"), F.col("rejected_qty")
    bad_receipt = (F.coalesce(dq > q, F.lit(False)) | F.coalesce(rq > dq, F.lit(False))
                   | (F.col("actual_delivery").isNull() & dq.isNotNull())
                   | (F.col("actual_delivery").isNotNull() & dq.isNull()))
    rules: list[tuple[str, Column]] = [
        ("unknown_supplier", F.col("_s_ok").isNull()),
        ("unknown_material", F.col("material_id").isNull() | F.col("_m_ok").isNull()),
        ("bad_quantity", F.coalesce(q <= 0, F.lit(False))),
        ("missing_expected", F.col("expected_delivery").isNull()),
        ("missing_price", F.col("unit_price").isNull()),
        ("bad_receipt", bad_receipt),
        ("repeated_row", F.col("n_copies") > 1),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return tagged.withColumn("rules", broken).select(*EXTRACT_COLUMNS, "n_copies", "rules")


def validate_extract(extract: DataFrame, suppliers: DataFrame, materials: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check every extract row against the order rules.

    Returns ``(violations, quarantined, clean)``: one violation row per
    (order_id, revision, rule) with the number of extract rows breaking it,
    exact repeats included (for ``repeated_row``, the number of copies); the
    distinct extract rows that break at least one rule, each with its number
    of copies and its rules; and the distinct rows that break none.
    """
    tagged = checkpointed(order_rule_breaches(extract, suppliers, materials))
    violations = (tagged.select("order_id", "revision", "n_copies", F.explode("rules").alias("rule"))
                  .groupBy("order_id", "revision", "rule")
                  .agg(F.sum("n_copies").alias("n_rows")))
    quarantined = tagged.filter(F.size("rules") > 0)
    clean = tagged.filter(F.size("rules") == 0).select(*EXTRACT_COLUMNS)
    return violations, quarantined, clean


def _null_if_any_null(value: Column, *inputs: Column) -> Column:
    cond = inputs[0].isNull()
    for c in inputs[1:]:
        cond = cond | c.isNull()
    return F.when(cond, F.lit(None)).otherwise(value)


def _flag(cond: Column) -> Column:
    """0/1 integer flag; null when the condition is null."""
    return cond.cast("int")


def enrich_orders(current: DataFrame, suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """Order facts: current orders with calendar, delivery, fulfilment, cost and flags.

    Inner joins on exact ids, so orders naming an unknown supplier or material
    drop out. Costs are rounded half-even to cents after being computed from
    unrounded parts; any null input makes the derived value null.
    """
    sup = suppliers.select("supplier_id", "distance_km", "transport_cost_per_km", "storage_cost_per_day")
    mat = materials.select("material_id")
    o = current.join(sup, "supplier_id", "inner").join(mat, "material_id", "inner")

    actual, expected = F.col("actual_delivery"), F.col("expected_delivery")
    delay_days = _null_if_any_null(F.greatest(F.datediff(actual, expected), F.lit(0)), actual, expected)
    delivered, rejected, qty = F.col("delivered_qty"), F.col("rejected_qty"), F.col("quantity")
    accepted = delivered - rejected
    transport = F.col("distance_km") * F.col("transport_cost_per_km")
    storage = F.col("delay_days") * F.col("storage_cost_per_day")
    total = F.col("accepted_qty") * F.col("unit_price") + F.col("_transport") + F.col("_storage")
    month = F.month("order_date")

    return (o
            .withColumn("month", month)
            .withColumn("season", season(F.col("month")))
            .withColumn("weather_risk", weather_risk(F.col("month")))
            .withColumn("delay_days", delay_days.cast("int"))
            .withColumn("delayed", _flag(F.col("delay_days") > 0))
            .withColumn("accepted_qty", accepted)
            .withColumn("partial_delivery", _flag(delivered < qty))
            .withColumn("quality_issue", _flag(rejected > 0))
            .withColumn("_transport", transport)
            .withColumn("_storage", storage)
            .withColumn("transport_cost", round_half_even(F.col("_transport"), 2))
            .withColumn("storage_cost", round_half_even(F.col("_storage"), 2))
            .withColumn("total_cost", round_half_even(total, 2))
            .withColumn("backup_used", _flag(F.col("delay_days") > BACKUP_DELAY_DAYS))
            .withColumn("jit_triggered", _flag(qty <= JIT_MAX_QUANTITY))
            .select(*FACT_COLUMNS))


def cost_overrun(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Baseline cost at list price for the ordered units, and the signed overrun.

    The landed cost bills only accepted units while the baseline bills every
    ordered unit, so short deliveries show up as savings (negative overrun).
    """
    price = suppliers.select("supplier_id", "price_per_unit")
    return (facts.join(price, "supplier_id", "inner")
            .withColumn("baseline_cost", F.col("quantity") * F.col("price_per_unit") + F.col("transport_cost"))
            .withColumn("cost_overrun", F.col("total_cost") - F.col("baseline_cost"))
            .drop("price_per_unit"))


def delivered(facts: DataFrame) -> DataFrame:
    """Facts of orders that have arrived."""
    return facts.filter(F.col("actual_delivery").isNotNull())


# Days added to the distance-based lead time to get the promised delivery date.
PROMISE_BUFFER_DAYS = 2


def promised_delivery(current: DataFrame, suppliers: DataFrame, buffer_days: int = PROMISE_BUFFER_DAYS) -> DataFrame:
    """Promised delivery by the lead-time rule, next to the date the order records.

    Lead time is one day per 200 km of supplier distance, truncated, plus a
    buffer; the gap is the recorded expected date minus the promised one.
    """
    sup = suppliers.select("supplier_id", "distance_km")
    lead = (F.floor(F.col("distance_km") / 200.0) + buffer_days).cast("int")
    return (current.select("order_id", "supplier_id", "order_date", "expected_delivery")
            .join(sup, "supplier_id", "inner")
            .withColumn("lead_time_days", lead)
            .withColumn("promised_delivery", F.date_add(F.col("order_date"), F.col("lead_time_days")))
            .withColumn("promise_gap_days", F.datediff(F.col("expected_delivery"), F.col("promised_delivery")))
            .select("order_id", "supplier_id", "order_date", "lead_time_days", "promised_delivery",
                    "expected_delivery", "promise_gap_days"))
