"""Explanation jobs: Shapley values of the delay forest, importance and per-question explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.explain import treeshap
from supplyscope.models import features as feat
from supplyscope.models import registry
from supplyscope.plans import modeling
from supplyscope.plans.common import tables

# |SHAP| above STRONG reads 'strongly', above MODERATE 'moderately', else 'slightly'.
STRONG, MODERATE = 0.08, 0.03
# Features that an order brings along; the others are its supplier's.
ORDER_FEATURES = ["quantity", "weather_risk"]
# Signed SHAP above RED is red, above 0 amber, else green.
RED = 0.05


def forest_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of this input's delay forest (fitted and saved on first use)."""
    model = modeling.delay_model(spark, data_dir)
    path = registry.model_path(spark, data_dir, "delay")
    return f"{path}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}"


def delay_forest(spark: SparkSession, data_dir: str) -> treeshap.Forest:
    """Leaf arrays of this input's delay forest."""
    return treeshap.read_forest(spark, forest_path(spark, data_dir), len(feat.DELAY_FEATURES))


def delay_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered order and feature, the Shapley contribution to P(late).

    The values belong to one saved model and one input, so they are written
    once next to the model, under the model files' fingerprint, and read back
    by later jobs; refitting the model gives a new fingerprint.
    """
    forest = delay_forest(spark, data_dir)
    model_dir = registry.model_path(spark, data_dir, "delay")
    path = f"{model_dir}-shap/{registry.folder_fingerprint(spark, model_dir)}"
    if not registry.table_saved(spark, path):
        rows = modeling.delay_features(spark, data_dir)
        shap = treeshap.explain(rows, forest, feat.DELAY_FEATURES, "order_id", apart=ORDER_FEATURES)
        shap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def importance(shap: DataFrame) -> DataFrame:
    """Mean |SHAP| per feature, ranked; eight rows, so the ranking window is bounded."""
    agg = shap.groupBy("feature", "position").agg(F.avg(F.abs("shap_value")).alias("impact"))
    return agg.withColumn("importance_rank", F.row_number().over(
        Window.orderBy(F.col("impact").desc(), F.col("position").asc())))


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance(delay_shap_values(spark, data_dir)).select("feature", "position", "impact", "importance_rank")


def tiers(imp: DataFrame) -> DataFrame:
    """'high' when impact is strictly above the exact median impact, else 'lower'."""
    med = imp.agg(F.median("impact").alias("median_impact"))
    return (imp.join(F.broadcast(med), how="inner")
            .select("feature", "impact", "median_impact",
                    F.when(F.col("impact") > F.col("median_impact"), "high").otherwise("lower").alias("tier")))


def importance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers(importance(delay_shap_values(spark, data_dir)))


def describe(shap: DataFrame, key: str) -> DataFrame:
    """Direction, strength, a sentence and a rank (by signed value) per explanation row."""
    v = F.col("shap_value")
    impact = F.when(v > 0, "increases").otherwise("reduces")
    strength = F.when(F.abs(v) > STRONG, "strongly").when(F.abs(v) > MODERATE, "moderately").otherwise("slightly")
    sentence = F.concat(F.initcap(F.regexp_replace("feature", "_", " ")), F.lit(" = "),
                        F.format_number(F.col("feature_value"), 3), F.lit(" "), strength, F.lit(" "), impact,
                        F.lit(" the risk of late delivery ("), F.format_number(v, 4), F.lit(")."))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(v.desc(), F.col("position").asc()))
    return shap.select("*", impact.alias("impact"), strength.alias("strength"), sentence.alias("explanation"),
                       rank.alias("explain_rank"))


def explain_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delay question: P(late) and eight explained feature rows, strongest push to lateness first."""
    predictions = modeling.predict_delay(spark, data_dir)
    rows = feat.delay_question_rows(
        tables(spark, data_dir).sourcing_requests.filter(F.col("request_type") == "delay").select(
            "scenario_id", "supplier_id", "quantity", "month"),
        tables(spark, data_dir).suppliers)
    shap = treeshap.explain(rows, delay_forest(spark, data_dir), feat.DELAY_FEATURES, "scenario_id", apart=ORDER_FEATURES)
    described = describe(shap, "scenario_id").join(predictions.select("scenario_id", "p_late"), "scenario_id")
    return described.select("scenario_id", "feature", "feature_value", "shap_value", "impact", "strength",
                            "explanation", "p_late", F.col("explain_rank").cast("int"))


def severity(explained: DataFrame) -> DataFrame:
    v = F.col("shap_value")
    return explained.select("scenario_id", "feature", "shap_value",
                            F.when(v > RED, "red").when(v > 0, "amber").otherwise("green").alias("severity"))


def explanation_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity(explain_orders(spark, data_dir))
