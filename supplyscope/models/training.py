"""Fitting, scoring and evaluating the three models with MLlib.

Delay: random forest classifier with balanced class weights, grown level by level (``forest``).
Overrun: standardised features into gradient-boosted regression trees, on large inputs grown by ``boosting``.
Cost: ordinary least squares with intercept.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.models import boosting, forest
from supplyscope.models.features import (COST_FEATURES, COST_LABEL, DELAY_FEATURES, DELAY_LABEL, OVERRUN_FEATURES,
                                         OVERRUN_LABEL)
from supplyscope.models.splits import SEED
from supplyscope.session import checkpointed

# Random forest: 200 trees of depth at most 8, at least 5 rows per leaf,
# two of the eight features tried at each split.
FOREST = {"numTrees": 200, "maxDepth": 8, "minInstancesPerNode": 5, "featureSubsetStrategy": "2", "seed": SEED}

# Boosting: 200 rounds of depth-4 trees with learning rate .05 on squared
# error. MLlib fits each tree to the gradient of (y - F)^2, which is twice the
# residual, so a step size of .025 applies the usual shrinkage of .05.
BOOSTING = {"maxIter": 200, "maxDepth": 4, "stepSize": 0.025, "lossType": "squared", "seed": SEED}


# Boosting execution: checkpoint the running predictions every ten rounds so
# the lineage of 200 rounds stays short and a lost executor recomputes little.
BOOSTING_EXECUTION = {"checkpointInterval": 10}
# Training rows above which the trees are grown by ``boosting``: its passes over the rows take less
# time than MLlib's, but on small inputs, where most of the time goes into starting jobs, MLlib is faster.
MANY_BOOSTED_ROWS = 2_000_000


ROWS_PER_PARTITION = 50_000
# In every pass over the rows each partition hands on the counts of all tree nodes, however
# few its rows are. Large inputs therefore get larger partitions before they get more.
MANY_PARTITIONS, MOST_ROWS_PER_PARTITION = 24, 2_000_000


def partitions_for(rows: int) -> int:
    """Number of partitions to train on, which depends on the number of rows only."""
    return max(8, min(-(-rows // ROWS_PER_PARTITION), MANY_PARTITIONS), -(-rows // MOST_ROWS_PER_PARTITION))


def spread(rows: DataFrame, key: str = "order_id", count: int | None = None, near: list[str] | None = None) -> DataFrame:
    """Training rows hash-partitioned by ``key`` and sorted within partitions, by ``near`` first if given.

    Training runs one task per partition and seeds its bootstrap samples by
    partition, so the number of partitions follows the number of rows, never the
    cluster: the same rows give the same model on any number of cores. The rows are
    kept, since they are read several times.
    """
    n = partitions_for(rows.count() if count is None else count)
    return checkpointed(rows.repartition(n, key).sortWithinPartitions(*(near or []), key))


# --- delay classifier -------------------------------------------------------------

def class_weights(train: DataFrame, label: str = DELAY_LABEL) -> DataFrame:
    """Balanced weight per label value: train rows / (2 x rows of that value)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return (counts.join(F.broadcast(total), how="inner")
            .select(F.col(label).cast("int").alias(label), "rows",
                    (F.col("_total") / (2.0 * F.col("rows"))).alias("weight")))


def with_weights(train: DataFrame, weights: DataFrame, label: str = DELAY_LABEL) -> DataFrame:
    # One row per label value, so the broadcast is bounded.
    return train.join(F.broadcast(weights.select(label, "weight")), label, "inner")


def delay_pipeline(**overrides) -> Pipeline:
    trees = RandomForestClassifier(featuresCol="features_vec", labelCol=DELAY_LABEL, weightCol="weight",
                                   probabilityCol="probability", **{**FOREST, **overrides})
    return Pipeline(stages=[VectorAssembler(inputCols=DELAY_FEATURES, outputCol="features_vec"), trees])


def fit_delay_model(train_weighted: DataFrame, **overrides) -> PipelineModel:
    return forest.fit(delay_pipeline(**overrides), spread(train_weighted), DELAY_FEATURES)


def p_late(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_late``, the forest's probability of a late delivery."""
    scored = model.transform(rows)
    return scored.withColumn("p_late", vector_to_array(F.col("probability"))[1]).drop(
        "features_vec", "rawPrediction", "probability", "prediction")


def classification_report(scored: DataFrame, label: str = DELAY_LABEL, pred: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, and accuracy."""
    c = scored.agg(
        F.count_if((F.col(label) == 1) & (F.col(pred) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 0)).alias("tn"))

    def safe(n, d):
        return F.when(d > 0, n.cast("double") / d).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    f1_0, f1_1 = f1(p0, r0), f1(p1, r1)
    acc = safe(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    return c.select(F.inline(F.array(
        row("On-Time", p0, r0, f1_0, s0),
        row("Delayed", p1, r1, f1_1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", safe(p0 * s0 + p1 * s1, n), safe(r0 * s0 + r1 * s1, n),
            safe(f1_0 * s0 + f1_1 * s1, n), n),
        row("accuracy", acc, acc, acc, n))))


def accuracy(scored: DataFrame, label: str = DELAY_LABEL, pred: str = "prediction") -> DataFrame:
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))


# --- overrun regressor --------------------------------------------------------------

def scaling_stats(train: DataFrame, features: list[str] = OVERRUN_FEATURES) -> DataFrame:
    """Per feature: position, train rows, mean and population standard deviation."""
    agg = train.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
                    *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col("_n").cast("long").alias("train_rows"),
                 F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"))
        for i, c in enumerate(features)])))


def scaler_stage(stats_rows: list, features: list[str] = OVERRUN_FEATURES) -> SQLTransformer:
    """A pipeline stage computing (x - mean) / scale per feature; scale 1 where std is 0.

    The statistics are a handful of numbers per feature, taken to the driver
    and written into the stage so that they are saved with the model.
    """
    by_name = {r["feature"]: r for r in stats_rows}
    exprs = []
    for c in features:
        r = by_name[c]
        scale = r["std"] if r["std"] not in (None, 0.0) else 1.0
        exprs.append(f"(CAST({c} AS DOUBLE) - ({float(r['mean'])!r})) / ({float(scale)!r}) AS z_{c}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def fit_overrun_model(train: DataFrame, stats_rows: list, **overrides) -> PipelineModel:
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in OVERRUN_FEATURES], outputCol="features_vec")
    gbt = GBTRegressor(featuresCol="features_vec", labelCol=OVERRUN_LABEL, predictionCol="predicted_overrun",
                       **{**BOOSTING, **BOOSTING_EXECUTION, **overrides})
    scaler, count = scaler_stage(stats_rows), train.count()
    pipeline, rows = Pipeline(stages=[scaler, assembler, gbt]), spread(train, count=count)
    if count <= MANY_BOOSTED_ROWS:
        return pipeline.fit(rows)
    return boosting.fit(pipeline, scaler.transform(rows), OVERRUN_FEATURES, assembler.getInputCols())


def predict_overrun(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.drop("features_vec", *[f"z_{c}" for c in OVERRUN_FEATURES])


def regression_metrics(scored: DataFrame, label: str, pred: str) -> DataFrame:
    """R-squared against the test mean and mean absolute error, with the row count."""
    mean = scored.agg(F.avg(label).alias("_mean"))
    j = scored.join(F.broadcast(mean), how="inner")
    agg = j.agg(F.count(F.lit(1)).alias("rows"),
                F.sum((F.col(label) - F.col(pred)) ** 2).alias("_sse"),
                F.sum((F.col(label) - F.col("_mean")) ** 2).alias("_sst"),
                F.avg(F.abs(F.col(label) - F.col(pred))).alias("mae"))
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("r2").alias("metric"), r2.alias("value"), F.col("rows").cast("long").alias("rows")),
        F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value"), F.col("rows").cast("long").alias("rows")))))


# --- cost regressor ------------------------------------------------------------------

def fit_cost_model(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=COST_FEATURES, outputCol="features_vec")
    ols = LinearRegression(featuresCol="features_vec", labelCol=COST_LABEL, predictionCol="predicted_cost",
                           solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                           standardization=False)
    return Pipeline(stages=[assembler, ols]).fit(spread(train))


def cost_coefficients(model: PipelineModel, spark) -> DataFrame:
    """'intercept' then one row per feature with its coefficient (model parameters, a few numbers)."""
    lr = model.stages[-1]
    rows = [("intercept", 0, float(lr.intercept))]
    rows += [(c, i + 1, float(v)) for i, (c, v) in enumerate(zip(COST_FEATURES, lr.coefficients.toArray()))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def predict_cost(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop("features_vec")
