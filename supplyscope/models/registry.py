"""Where fitted models live, and reuse of a model fitted on the same input.

A model is saved under the dataset's output folder in a sub-folder named by
a fingerprint of its input files (path, size and modification time), so a
scoring job reuses the model fitted on exactly the data it reads and refits
after the input changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from supplyscope.plans.common import dataset_root
from supplyscope.sources import fingerprint

MODEL_INPUTS = ("purchase_orders", "suppliers", "materials")
# Bumped when features, splits or model settings change, so saved models of an
# older definition are not reused.
MODEL_VERSION = 2



def input_fingerprint(spark: SparkSession, data_dir: str, names=MODEL_INPUTS) -> str:
    return fingerprint.input_fingerprint(spark, data_dir, names)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/models/{input_fingerprint(spark, data_dir)}-v{MODEL_VERSION}/{name}"


def folder_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of every file below ``path`` (name, size, modification time)."""
    return fingerprint.files_fingerprint(spark, [path])


def table_saved(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder written by Spark at ``path`` is complete."""
    return fingerprint.complete(spark, path)


def saved(spark: SparkSession, path: str) -> bool:
    return fingerprint.complete(spark, path + "/metadata")


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_or_fit(spark: SparkSession, data_dir: str, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The saved model for this input if there is one, else a freshly fitted and saved one."""
    path = model_path(spark, data_dir, name)
    if saved(spark, path):
        return PipelineModel.load(path)
    model = fit()
    save(model, path)
    return model
