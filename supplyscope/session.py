"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``. A local session may leave
    that unset; the SQL warehouse folder, where managed tables go, is used then.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_supplyscope"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/rdd-checkpoints"
    sc.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job output below the shared root, e.g. ``tables/supplier_stats``."""
    return "/".join([shared_root(spark), "supplyscope", *parts])


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise recompute the same input several
    times; the copy lives on shared storage, so a lost executor does not
    lose it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _importable_on_workers(spark: SparkSession) -> bool:
    """Whether Python workers can already import this package (one tiny job)."""
    def probe(_):
        import importlib.util

        return importlib.util.find_spec("supplyscope") is not None

    return bool(spark.sparkContext.parallelize([0], 1).map(probe).first())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python on executors (``mapInPandas``, stateful streaming)
    refer to functions of this package. Where workers cannot import it, a
    zip of it is written below the shared root through the Hadoop file
    system and added with ``addPyFile``.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_supplyscope_shipped", False):
        return
    if not _importable_on_workers(spark):
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in sorted(os.walk(pkg_dir)):
                for name in sorted(files):
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        data = buf.getvalue()
        target = output_path(spark, "pyfiles", f"supplyscope-{hashlib.sha1(data).hexdigest()[:12]}.zip")
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(target)
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        sc.addPyFile(target)
    sc._supplyscope_shipped = True
