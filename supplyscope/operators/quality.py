"""Data-quality checks: declared keys, not-null columns, orphans and expected content.

Keys and not-null rules are declared but not enforced by Parquet, so they
are reported as violation counts instead of being trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long_rows(table: str, one_row: DataFrame, checks: list[str]) -> DataFrame:
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                 F.col(c).cast("long").alias("value")) for c in checks])))


def table_checks(table: str, df: DataFrame, key: str) -> DataFrame:
    """row_count, duplicate_key and null_<column> for every column of one table."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])
    dup = (df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
           .agg(F.count(F.lit(1)).alias("duplicate_key")))
    return (_long_rows(table, counts, ["row_count", *[f"null_{c}" for c in cols]])
            .unionByName(_long_rows(table, dup, ["duplicate_key"])))


def integrity_report(current: DataFrame, facts: DataFrame, suppliers: DataFrame, materials: DataFrame,
                     inventory: DataFrame) -> DataFrame:
    """(table_name, check_name, value) rows for suppliers, materials, inventory and current orders."""
    out = (table_checks("suppliers", suppliers, "supplier_id")
           .unionByName(table_checks("materials", materials, "material_id"))
           .unionByName(table_checks("inventory", inventory, "material_id"))
           .unionByName(table_checks("orders", current, "order_id")))
    dup_names = (suppliers.groupBy("supplier_name").agg(F.count_distinct("supplier_id").alias("n"))
                 .filter(F.col("n") > 1).agg(F.count(F.lit(1)).alias("duplicate_name")))
    out = out.unionByName(_long_rows("suppliers", dup_names, ["duplicate_name"]))
    orphan_s = (current.filter(F.col("supplier_id").isNotNull())
                .join(suppliers.select("supplier_id"), "supplier_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("orphan_supplier")))
    orphan_m = (current.filter(F.col("material_id").isNotNull())
                .join(materials.select("material_id"), "material_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("orphan_material")))
    delayed = facts.agg(F.coalesce(F.sum("delayed"), F.lit(0)).alias("delayed_orders"))
    return (out.unionByName(_long_rows("orders", orphan_s, ["orphan_supplier"]))
            .unionByName(_long_rows("orders", orphan_m, ["orphan_material"]))
            .unionByName(_long_rows("orders", delayed, ["delayed_orders"])))
