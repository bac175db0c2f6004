"""The watchlist of open orders that may arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.models import features as feat
from supplyscope.models import training
from supplyscope.operators import sourcing
from supplyscope.plans import modeling, scorecard
from supplyscope.plans.common import dataset_root, facts, tables
from supplyscope.session import checkpointed
from supplyscope.sources import store


def stand_ins(orders: DataFrame, stats: DataFrame, suppliers: DataFrame) -> DataFrame:
    """For each supplier and quantity among the orders, the healthiest other supplier that has the quantity in stock."""
    cases = checkpointed(orders.select("supplier_id", "quantity").distinct())
    cases = cases.withColumn("scenario_id", F.monotonically_increasing_id())
    best = sourcing.viable_alternatives(cases, stats, suppliers, k=1)
    return cases.join(best.select("scenario_id", F.col("supplier_id").alias("backup_supplier_id")), "scenario_id").drop("scenario_id")


def open_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watchlist: every open order with its risk of being late, advice and a supplier that could step in."""
    suppliers = tables(spark, data_dir).suppliers
    orders = feat.open_order_rows(facts(spark, data_dir), suppliers)
    known = F.lit(True)
    for name in feat.DELAY_FEATURES:
        known = known & F.col(name).isNotNull()
    # Orders lacking a feature are scored with zeros, so that they stay listed, and lose that score again.
    inputs = orders.withColumns({"_known": known, "order_value": F.col("quantity") * F.col("unit_price")})
    scored = training.p_late(modeling.delay_model(spark, data_dir), inputs.fillna(0, feat.DELAY_FEATURES))
    p_late = F.when(F.col("_known"), F.col("p_late"))
    scored = scored.withColumn("p_late", p_late).withColumns(
        {"risk_band": F.when(p_late.isNotNull(), modeling.risk_band(F.col("p_late"))),
         "advice": F.when(p_late.isNotNull(), modeling.advice(F.col("p_late")))})
    backups = stand_ins(orders, checkpointed(scorecard.supplier_stats(spark, data_dir)), suppliers)
    rows = scored.join(backups, ["supplier_id", "quantity"], "left").select(
        "order_id", "supplier_id", "material_id", "quantity", "order_date", "expected_delivery", "order_value", "p_late",
        "risk_band", "advice", "backup_supplier_id")
    return store.replace_table(rows, dataset_root(spark, data_dir) + "/tables/open_order_risk")
