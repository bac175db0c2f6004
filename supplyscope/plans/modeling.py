"""Model training, evaluation, persistence and what-if scoring jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.models import features as feat
from supplyscope.models import registry, splits, training
from supplyscope.plans.common import facts, tables, with_facts
from supplyscope.session import checkpointed

# Probability above which a delivery is predicted late.
DECISION_THRESHOLD = 0.5
# Risk bands on P(late): above HIGH is high risk, above MEDIUM is medium.
HIGH_RISK, MEDIUM_RISK = 0.6, 0.35


def training_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.training_facts(facts(spark, data_dir), tables(spark, data_dir).suppliers)


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight delay features and the label per delivered order."""
    return feat.delay_rows(training_facts(spark, data_dir))


# Delay feature rows of delivered orders with supplier attributes.
DELAY_FEATURES_SQL = with_facts("""
SELECT order_id, distance_km, quantity, price_per_unit, reliability_score, geopolitical_risk, strike_risk,
       transport_cost, weather_risk,
       [CAST(distance_km AS DOUBLE), CAST(quantity AS DOUBLE), price_per_unit, reliability_score, geopolitical_risk,
        strike_risk, transport_cost, weather_risk] AS features, delayed
FROM (SELECT f.order_id, s.distance_km, f.quantity, s.price_per_unit, s.reliability_score, s.geopolitical_risk,
             s.strike_risk, f.transport_cost, f.weather_risk, f.delayed
      FROM facts f JOIN suppliers s USING (supplier_id) WHERE f.actual_delivery IS NOT NULL)
WHERE distance_km IS NOT NULL AND quantity IS NOT NULL AND price_per_unit IS NOT NULL
  AND reliability_score IS NOT NULL AND geopolitical_risk IS NOT NULL AND strike_risk IS NOT NULL
  AND transport_cost IS NOT NULL AND weather_risk IS NOT NULL AND delayed IS NOT NULL
""")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_split(delay_features(spark, data_dir)).select("order_id", "side")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(delay_features(spark, data_dir)).select("order_id", "delayed", "side")


def _delay_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay rows with their side; kept, since splitting, weighting, fitting and scoring each read them."""
    return splits.stratified_split(checkpointed(delay_features(spark, data_dir).drop("features")))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.class_weights(_delay_split(spark, data_dir).filter(F.col("side") == "train"))


def _fit_delay(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> PipelineModel:
    split = split if split is not None else _delay_split(spark, data_dir)
    train = split.filter(F.col("side") == "train")
    return training.fit_delay_model(training.with_weights(train, training.class_weights(train)))


def delay_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The delay forest fitted on this input, fitted and saved on first use."""
    return registry.load_or_fit(spark, data_dir, "delay", lambda: _fit_delay(spark, data_dir))


def _score_delay(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return training.p_late(model, rows).withColumn(
        "prediction", (F.col("p_late") > DECISION_THRESHOLD).cast("int"))


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the stratified train side, save it, and score the test side."""
    split = _delay_split(spark, data_dir)
    model = _fit_delay(spark, data_dir, split)
    registry.save(model, registry.model_path(spark, data_dir, "delay"))
    test = split.filter(F.col("side") == "test")
    return _score_delay(model, test).select("order_id", "delayed", "p_late", "prediction")


def _delay_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _delay_split(spark, data_dir)
    return _score_delay(delay_model(spark, data_dir), split.filter(F.col("side") == "test"))


def delay_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.classification_report(_delay_test_scores(spark, data_dir))


CV_FOLDS = 5
# Folds of small inputs fitted at the same time: each fit is a chain of Spark jobs that does
# not keep every core busy, so the scheduler interleaves them. A fit of more rows keeps all
# cores busy, and several at once would only multiply the memory and disk in use.
CV_PARALLELISM, CV_PARALLEL_ROWS = 5, 400_000


def folds_at_once(rows: int, folds: int) -> int:
    return min(CV_PARALLELISM, folds) if rows <= CV_PARALLEL_ROWS else 1


def cross_validate_delay(spark: SparkSession, data_dir: str, folds: int = CV_FOLDS, **forest) -> DataFrame:
    """Stratified k-fold accuracy of the forest on all delay rows, with mean and population std."""
    from concurrent.futures import ThreadPoolExecutor

    rows = checkpointed(splits.stratified_folds(delay_features(spark, data_dir), k=folds))

    def fold_accuracy(k: int):
        train = rows.filter(F.col("fold") != k)
        model = training.fit_delay_model(training.with_weights(train, training.class_weights(train)), **forest)
        r = training.accuracy(_score_delay(model, rows.filter(F.col("fold") == k))).first()
        return k, int(r["rows"]), float(r["accuracy"])

    with ThreadPoolExecutor(max_workers=folds_at_once(rows.count(), folds)) as pool:
        results = sorted(pool.map(fold_accuracy, range(1, folds + 1)))
    # Five (fold, rows, accuracy) figures: a bounded result assembled on the driver.
    per_fold = spark.createDataFrame(results, "fold int, rows long, accuracy double")
    summary = per_fold.agg(F.lit(0).alias("fold"), F.sum("rows").cast("long").alias("rows"),
                           F.avg("accuracy").alias("accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"))
    return (per_fold.withColumn("std_accuracy", F.lit(None).cast("double"))
            .unionByName(summary).select(F.col("fold").cast("int"), "rows", "accuracy", "std_accuracy"))


# --- overrun ------------------------------------------------------------------------

def _overrun_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_split(feat.overrun_rows(training_facts(spark, data_dir)))


def overrun_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of the nine overrun features on the train side."""
    return training.scaling_stats(_overrun_split(spark, data_dir).filter(F.col("side") == "train"))


def _fit_overrun(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> PipelineModel:
    split = split if split is not None else _overrun_split(spark, data_dir)
    train = split.filter(F.col("side") == "train")
    stats = [r.asDict() for r in training.scaling_stats(train).collect()]
    return training.fit_overrun_model(train, stats)


def overrun_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Scaler and boosted trees fitted on this input, fitted and saved on first use."""
    return registry.load_or_fit(spark, data_dir, "overrun", lambda: _fit_overrun(spark, data_dir))


def train_overrun_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaler and boosted trees on the train side, save them together, score the test side."""
    split = checkpointed(_overrun_split(spark, data_dir))
    model = _fit_overrun(spark, data_dir, split)
    registry.save(model, registry.model_path(spark, data_dir, "overrun"))
    return training.predict_overrun(model, split.filter(F.col("side") == "test")).select(
        "order_id", "cost_overrun", "predicted_overrun")


def overrun_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _overrun_split(spark, data_dir).filter(F.col("side") == "test")
    scored = training.predict_overrun(overrun_model(spark, data_dir), test)
    return training.regression_metrics(scored, "cost_overrun", "predicted_overrun")


# --- cost -----------------------------------------------------------------------------

def _cost_train(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.cost_rows(training_facts(spark, data_dir))
    return splits.holdout_split(rows).filter(F.col("side") == "train")


def cost_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return registry.load_or_fit(spark, data_dir, "cost", lambda: training.fit_cost_model(_cost_train(spark, data_dir)))


def train_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the least-squares cost model on the train side, save it, report its coefficients."""
    model = training.fit_cost_model(_cost_train(spark, data_dir))
    registry.save(model, registry.model_path(spark, data_dir, "cost"))
    return training.cost_coefficients(model, spark)


# --- one training run ---------------------------------------------------------------

def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save all three models; refresh the scorecard and forecast in the same run.

    The delay, overrun and cost fits are independent chains of Spark jobs and
    run side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    from supplyscope.plans import forecasting, scorecard

    def delay_metrics():
        scores = checkpointed(train_delay_model(spark, data_dir))
        acc = training.accuracy(scores).first()["accuracy"]
        cv = {r.fold: r for r in cross_validate_delay(spark, data_dir).collect()}[0]
        return [("delay", "accuracy", float(acc)), ("delay", "cv_mean", float(cv.accuracy)),
                ("delay", "cv_std", float(cv.std_accuracy))]

    def overrun_metrics():
        scores = checkpointed(train_overrun_model(spark, data_dir))
        m = training.regression_metrics(scores, "cost_overrun", "predicted_overrun").collect()
        return [("overrun", r.metric, float(r.value) if r.value is not None else None) for r in m]

    def cost_metrics():
        train_cost_model(spark, data_dir)
        return [("cost", "train_rows", float(_cost_train(spark, data_dir).count()))]

    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = [pool.submit(f) for f in (delay_metrics, overrun_metrics, cost_metrics)]
        metrics = [row for p in parts for row in p.result()]
    scorecard.supplier_scorecard_refresh(spark, data_dir)
    forecasting.demand_forecast_refresh(spark, data_dir)
    # Six evaluation figures: a bounded result assembled on the driver.
    return spark.createDataFrame(metrics, "model string, metric string, value double")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each model, load it back, and compare both copies' predictions on all their rows."""
    training_rows = training_facts(spark, data_dir)
    cases = [
        ("delay", _fit_delay(spark, data_dir), feat.delay_rows(training_rows),
         lambda m, r: training.p_late(m, r).withColumnRenamed("p_late", "_pred")),
        ("overrun", _fit_overrun(spark, data_dir), feat.overrun_rows(training_rows),
         lambda m, r: training.predict_overrun(m, r).withColumnRenamed("predicted_overrun", "_pred")),
        ("cost", training.fit_cost_model(_cost_train(spark, data_dir)), feat.cost_rows(training_rows),
         lambda m, r: training.predict_cost(m, r).withColumnRenamed("predicted_cost", "_pred")),
    ]
    out = None
    for name, model, rows, score in cases:
        path = registry.model_path(spark, data_dir, name) + "-roundtrip"
        registry.save(model, path)
        loaded = PipelineModel.load(path)
        both = score(loaded, score(model, rows).withColumnRenamed("_pred", "_a")).withColumnRenamed("_pred", "_b")
        cmp = both.agg(F.count(F.lit(1)).alias("rows_compared"),
                                        F.coalesce(F.max(F.abs(F.col("_a") - F.col("_b"))), F.lit(0.0))
                                        .alias("max_abs_diff"))
        cmp = cmp.select(F.lit(name).alias("model"), F.col("rows_compared").cast("long"), "max_abs_diff")
        out = cmp if out is None else out.unionByName(cmp)
    return out


# --- what-if scoring ------------------------------------------------------------------

def _questions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    r = tables(spark, data_dir).sourcing_requests
    return r.filter(F.col("request_type") == kind).select(
        "scenario_id", "supplier_id", "quantity", "month", "delay_days", "partial_delivery", "quality_issue")


def predict_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(late) for each delay question from the delay forest."""
    rows = feat.delay_question_rows(_questions(spark, data_dir, "delay"), tables(spark, data_dir).suppliers)
    return training.p_late(delay_model(spark, data_dir), rows).select(
        "scenario_id", "supplier_id", "quantity", "month", "weather_risk", "transport_cost", "p_late")


def risk_band(p: F.Column) -> F.Column:
    return F.when(p > HIGH_RISK, "HIGH").when(p > MEDIUM_RISK, "MEDIUM").otherwise("LOW")


def advice(p: F.Column) -> F.Column:
    return F.when(p > HIGH_RISK, "use_backup").when(p > MEDIUM_RISK, "monitor").otherwise("proceed")


def delay_bands(predictions: DataFrame) -> DataFrame:
    """Risk band, three-way advice and two-way action per prediction."""
    p = F.col("p_late")
    action = F.when(p > HIGH_RISK, "use_backup").otherwise("safe_to_order")
    return predictions.select("scenario_id", "p_late", risk_band(p).alias("risk_band"), advice(p).alias("advice"),
                              action.alias("action"))


def delay_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_bands(predict_delay(spark, data_dir))


def predict_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear cost estimate for each delay question with two days of storage."""
    rows = feat.cost_question_rows(_questions(spark, data_dir, "delay"), tables(spark, data_dir).suppliers)
    return training.predict_cost(cost_model(spark, data_dir), rows).select(
        "scenario_id", "supplier_id", "predicted_cost")


def predict_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if overrun per overrun question, floored at 0, with baseline and total."""
    return overrun_totals(spark, data_dir, _questions(spark, data_dir, "overrun"))


def overrun_totals(spark: SparkSession, data_dir: str, questions: DataFrame) -> DataFrame:
    """Baseline, predicted overrun and total cost of each question's supplier."""
    rows = feat.overrun_question_rows(questions, tables(spark, data_dir).suppliers)
    scored = training.predict_overrun(overrun_model(spark, data_dir), rows)
    baseline = F.col("quantity") * F.col("price_per_unit") + F.col("distance_km") * F.col("transport_cost_per_km")
    over = F.greatest(F.col("predicted_overrun"), F.lit(0.0))
    return scored.select("scenario_id", "supplier_id", baseline.alias("baseline_cost"),
                         over.alias("predicted_overrun"), (baseline + over).alias("total_cost"))


def supplier_month_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(late) of every supplier in every calendar month at its median order quantity.

    Suppliers x 12 rows: the per-supplier view for comparing delay risk
    across suppliers without pairing every question with every supplier.
    """
    t = tables(spark, data_dir)
    medians = (facts(spark, data_dir).groupBy("supplier_id")
               .agg(F.percentile_approx("quantity", 0.5, 10_000).alias("quantity")))
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    grid = medians.select("supplier_id", "quantity", months).withColumn("scenario_id", F.lit(None).cast("long"))
    rows = feat.delay_question_rows(grid, t.suppliers)
    scored = training.p_late(delay_model(spark, data_dir), rows)
    return scored.select("supplier_id", "month", "quantity", "weather_risk", "p_late",
                         (F.bround(F.col("p_late") * 1000.0, 0) / 10.0).alias("delay_pct"))
