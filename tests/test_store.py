"""Replacing tables while they are being read."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from supplyscope.sources import store


def test_open_readers_keep_their_version(spark, tmp_path):
    path = str(tmp_path / "table")
    before = store.replace_table(spark.range(5), path)
    after = store.replace_table(spark.range(9), path)
    assert (before.count(), after.count(), store.read_latest(spark, path).count()) == (5, 9, 9)


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    store.replace_table(spark.range(5), path)
    with pytest.raises(PySparkException):
        store.replace_table(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), path)
    assert store.read_latest(spark, path).count() == 5
    assert store.replace_table(spark.range(7), path).count() == 7
