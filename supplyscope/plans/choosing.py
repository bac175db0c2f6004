"""Jobs that name the best few suppliers for each sourcing question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.explain import treeshap
from supplyscope.functions.calendar import DEFAULT_WEATHER_RISK, weather_risk
from supplyscope.models import bounds, registry, training
from supplyscope.models.features import ASSUMED_STORAGE_DAYS, DELAY_FEATURES, OVERRUN_FEATURES
from supplyscope.operators import choices
from supplyscope.plans import explaining, modeling, scorecard
from supplyscope.plans.common import tables


def _questions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    asked = tables(spark, data_dir).sourcing_requests.filter(F.col("request_type") == kind)
    return asked.select("scenario_id", "supplier_id", "material_id", "quantity",
                        weather_risk(F.col("month"), DEFAULT_WEATHER_RISK).alias("weather_risk"))


def _scored(spark: SparkSession, data_dir: str, ends: list[float]) -> DataFrame:
    """P(late) of every supplier for each quantity range and weather risk."""
    rows = choices.per_range(tables(spark, data_dir).suppliers, ends).dropna(subset=DELAY_FEATURES)
    return training.p_late(modeling.delay_model(spark, data_dir), rows)


def _quantity_steps(spark: SparkSession, data_dir: str) -> list[float]:
    """Quantities at which the delay forest's answer can change."""
    return treeshap.split_values(spark, explaining.forest_path(spark, data_dir), DELAY_FEATURES.index("quantity"))


def lowest_delay_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four suppliers least likely to be late for each delay question, beside the one asked about."""
    steps = _quantity_steps(spark, data_dir)
    asked = modeling.predict_delay(spark, data_dir).select(
        "scenario_id", choices.delay_percentage(F.col("p_late")).alias("asked_delay_pct"))
    questions = (_questions(spark, data_dir, "delay").filter("quantity is not null")
                 .select("scenario_id", F.col("supplier_id").alias("asked_supplier_id"), "weather_risk",
                         choices.range_of(F.col("quantity"), steps).alias("range"))
                 .join(asked, "scenario_id", "left"))
    scored = _scored(spark, data_dir, [*steps, (steps[-1] if steps else 0) + 1])
    return choices.lowest_delay(questions, scored).select(
        "scenario_id", "risk_rank", "supplier_id", "supplier_name", "delay_pct", "asked_supplier_id",
        "asked_delay_pct")


def recommend_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best suppliers for each recommendation question by cost, punctuality and health."""
    questions = _questions(spark, data_dir, "recommend").drop("supplier_id").filter("quantity is not null")
    least, most = questions.agg(F.min("quantity"), F.max("quantity")).first()
    low, high = (least - 0.5, float(most)) if least is not None else (0.5, 1.0)
    suppliers = tables(spark, data_dir).suppliers
    costs = (suppliers.withColumn("transport_cost", F.col("distance_km") * F.col("transport_cost_per_km"))
             .select("supplier_id", "price_per_unit", "transport_cost", F.lit(0).alias("all"),
                     choices.cost_of(F.lit(low)).alias("at_low"), choices.cost_of(F.lit(high)).alias("at_high"))
             .dropna())
    # Only suppliers that none exceeds at both ends: a handful, however long the supplier list.
    lines = [tuple(r) for r in choices.contenders(costs, "all", 1).select("price_per_unit", "transport_cost").collect()]
    dearest = choices.highest_lines(lines or [(0.0, 0.0)], low, high)
    steps = _quantity_steps(spark, data_dir)
    bounds = sorted({b for b in [*steps, *(start for start, _, _ in dearest)] if low < b < high})
    health = scorecard.supplier_stats(spark, data_dir).select("supplier_id", F.col("health_score").alias("health"))
    scored = (_scored(spark, data_dir, [*bounds, high]).join(health, "supplier_id", "left")
              .fillna(choices.DEFAULT_HEALTH, ["health"]))
    placed = questions.withColumn("range", choices.range_of(F.col("quantity"), bounds))
    return choices.recommend(placed, scored, dearest, [low, *bounds])


# What a question fixes for the overrun model; the other inputs belong to the supplier.
ASKED = ["quantity", "weather_risk", "delay_days", "partial_delivery", "quality_issue"]


def overrun_pairs(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Overrun questions, each with the suppliers that may be among its ``k`` cheapest.

    Questions between the same thresholds of the overrun model form a group: the model
    answers them alike for any one supplier. The number of groups depends on the model,
    not on the number of questions, and suppliers are narrowed down once per group.
    """
    scaler, _, trees = modeling.overrun_model(spark, data_dir).stages
    path = f"{registry.model_path(spark, data_dir, 'overrun')}/stages/2_{trees.uid}"
    leaves = bounds.read_leaves(spark, path, trees.treeWeights, len(OVERRUN_FEATURES))
    own = [name for name in OVERRUN_FEATURES if name not in ASKED]

    def scaled(rows: DataFrame, names: list[str]) -> DataFrame:
        """Add the model's scaled inputs of these names."""
        others = [name for name in OVERRUN_FEATURES if name not in names]
        return scaler.transform(rows.withColumns({name: F.lit(0.0) for name in others})).drop(
            *others, *[f"z_{name}" for name in others])

    assumed = {"delay_days": ASSUMED_STORAGE_DAYS, "partial_delivery": 0, "quality_issue": 0}
    asked = tables(spark, data_dir).sourcing_requests.filter((F.col("request_type") == "overrun") & F.col("quantity").isNotNull())
    asked = scaled(asked.select("scenario_id", "month", weather_risk(F.col("month"), DEFAULT_WEATHER_RISK).alias("weather_risk"),
                                "quantity", *assumed).fillna(assumed), ASKED)
    between = [choices.range_of(F.col(f"z_{name}"), bounds.thresholds(leaves, OVERRUN_FEATURES.index(name))).alias(name)
               for name in ASKED]
    asked = asked.withColumn("group", F.struct(*between, choices.quantity_class(F.col("quantity")).alias("size")))
    groups = asked.groupBy("group").agg(F.min("quantity").alias("low"), F.max("quantity").alias("high"),
                                        *[F.min(f"z_{name}").alias(f"z_{name}") for name in ASKED])
    suppliers = tables(spark, data_dir).suppliers.select(
        "supplier_id", *own, "price_per_unit", (F.col("distance_km") * F.col("transport_cost_per_km")).alias("transport")).dropna()
    # Suppliers alike in all that counts cost the same, so only the first by id can be listed.
    alike = Window.partitionBy(*own, "price_per_unit", "transport").orderBy("supplier_id")
    suppliers = scaled(suppliers.withColumn("_copy", F.row_number().over(alike)).filter(F.col("_copy") <= k).drop("_copy"), own)
    left = choices.cheapest_per_group(suppliers, groups, leaves, [f"z_{name}" for name in OVERRUN_FEATURES], k)
    return asked.select("scenario_id", "month", "quantity", *assumed, "group").join(left, "group").drop("group")


def cheapest_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three suppliers with the lowest predicted total cost for each overrun question."""
    totals = modeling.overrun_totals(spark, data_dir, overrun_pairs(spark, data_dir))
    names = tables(spark, data_dir).suppliers.select("supplier_id", "supplier_name")
    return choices.cheapest(totals.join(names, "supplier_id").filter("total_cost is not null"))
