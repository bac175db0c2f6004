"""Replace-by-version table folders for keyed tables that are updated in place.

A Parquet folder cannot be overwritten while it is being read, so a table
that is merged with its own previous state is written as numbered versions
``<path>/v=<n>``. A version counts once Spark has committed it (its
``_SUCCESS`` marker exists); readers take the newest committed version, and
a writer that stopped half-way leaves an uncommitted version that the next
run overwrites. Old versions are kept; pruning them is left to the storage
lifecycle so a reader never loses the folder it is scanning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = _fs(spark, path)
    return fs.exists(root)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest committed version, looked for from the highest number down."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    for v in sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/v={v}/_SUCCESS")):
            return v
    return None


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None if there is none."""
    v = latest_version(spark, path)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/v={v}")


def write_next(df: DataFrame, path: str) -> int:
    """Write ``df`` as the version after the newest committed one; return its number."""
    spark = df.sparkSession
    v = (latest_version(spark, path) or 0) + 1
    df.write.mode("overwrite").parquet(f"{path}/v={v}")
    return v


def replace_table(df: DataFrame, path: str, schema=None) -> DataFrame:
    """Write ``df`` as the table's next version and return that version.

    Open readers keep the version they started with, and a write that stops
    half-way leaves the version before it in place.
    """
    write_next(df, path)
    return read_latest(df.sparkSession, path, schema)
