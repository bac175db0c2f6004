"""Fingerprints of input files, to tell whether a derived table is still current."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from supplyscope.sources.tables import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of every file below ``paths`` (name, size, modification time); listing only."""
    parts = []
    for path in paths:
        fs, root = _fs(spark, path)
        it = fs.listFiles(root, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, data_dir: str, names) -> str:
    return files_fingerprint(spark, [table_path(data_dir, n) for n in names])


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder written by Spark at ``path`` has its ``_SUCCESS`` marker."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))
