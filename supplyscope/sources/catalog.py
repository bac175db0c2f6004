"""Publishing tables and views to the session catalog for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.sources.store import write_next

DEFAULT_DATABASE = "procurement"


def publish_table(spark: SparkSession, df: DataFrame, database: str, name: str, path: str) -> None:
    """Replace table ``database.name`` with ``df``, stored as the next version below ``path``."""
    version = write_next(df, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.catalog.createTable(f"{database}.{name}", path=f"{path}/v={version}", source="parquet")
    spark.catalog.refreshTable(f"{database}.{name}")


def publish_view(spark: SparkSession, database: str, name: str, select_sql: str) -> None:
    """Create or replace view ``database.name`` over published tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {select_sql}")


def relation_counts(spark: SparkSession, database: str, relations: list[tuple[str, str]]) -> DataFrame:
    """(relation_name, kind, row_count) for each published relation, computed lazily."""
    parts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("relation_name"), F.lit(kind).alias("kind"), "row_count")
             for name, kind in relations]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_relations(spark: SparkSession, names: tuple[str, ...], database: str = DEFAULT_DATABASE) -> DataFrame:
    """Those of the named relations that ``database`` has, each with its kind and sorted column names."""
    rows = [(t.name, "view" if t.tableType == "VIEW" else "table", sorted(spark.table(f"{database}.{t.name}").columns))
            for t in spark.catalog.listTables(database) if t.name in names and t.database == database]
    return spark.createDataFrame(rows, "relation_name string, kind string, column_names array<string>")


def run_sql(spark: SparkSession, text: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Run user SQL with ``database`` as the current database; names resolve when the text is analysed."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The n rows with the smallest key, with ``preview_rank`` 1..n; n must be 5..100."""
    if not 5 <= n <= 100:
        raise ValueError("preview size must be between 5 and 100")
    top = df.orderBy(F.col(key).asc()).limit(n)
    ranked = top.withColumn("preview_rank", F.row_number().over(Window.orderBy(F.col(key).asc())))
    return ranked.select("preview_rank", *df.columns)
