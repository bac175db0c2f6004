"""Declared schemas of the procurement tables and their Parquet readers.

Every table is read with a declared schema, never an inferred one, so a
column that changes type upstream fails loudly at the scan instead of
silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.DateType(), T.TimestampNTZType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PURCHASE_ORDERS = _schema(
    ("order_id", S), ("revision", I), ("supplier_id", S), ("material_id", S),
    ("quantity", L), ("order_date", DT), ("expected_delivery", DT), ("actual_delivery", DT),
    ("delivered_qty", L), ("rejected_qty", L), ("unit_price", D), ("buyer_note", S),
    ("loaded_at", TS),
)

SUPPLIERS = _schema(
    ("supplier_id", S), ("supplier_name", S), ("location", S), ("distance_km", D),
    ("price_per_unit", D), ("transport_cost_per_km", D), ("reliability_score", D),
    ("available_stock", L), ("storage_cost_per_day", D), ("geopolitical_risk", D),
    ("strike_risk", D), ("quality_score", D), ("max_capacity", L),
)

MATERIALS = _schema(
    ("material_id", S), ("material_name", S), ("category", S), ("unit", S), ("base_demand", L),
)

INVENTORY = _schema(
    ("material_id", S), ("material_name", S), ("current_stock", L), ("reorder_level", L),
    ("storage_capacity", L), ("daily_consumption", L), ("counted_at", TS),
)

SOURCING_REQUESTS = _schema(
    ("scenario_id", L), ("request_type", S), ("supplier_id", S), ("material_id", S),
    ("quantity", L), ("month", I), ("delay_days", I), ("partial_delivery", I),
    ("quality_issue", I), ("avg_delay_days", D), ("requested_by", S), ("requested_at", TS),
)

# Order facts: the enriched current orders, published as the ``purchase_orders`` table.
ORDER_FACTS = _schema(
    ("order_id", S), ("supplier_id", S), ("material_id", S), ("quantity", L),
    ("delivered_qty", L), ("accepted_qty", L), ("rejected_qty", L), ("order_date", DT),
    ("expected_delivery", DT), ("actual_delivery", DT), ("delay_days", I), ("delayed", I),
    ("partial_delivery", I), ("quality_issue", I), ("backup_used", I), ("jit_triggered", I),
    ("unit_price", D), ("transport_cost", D), ("storage_cost", D), ("total_cost", D),
    ("weather_risk", D), ("month", I), ("season", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": PURCHASE_ORDERS,
    "suppliers": SUPPLIERS,
    "materials": MATERIALS,
    "inventory": INVENTORY,
    "sourcing_requests": SOURCING_REQUESTS,
}

KEYS: dict[str, str] = {
    "suppliers": "supplier_id",
    "materials": "material_id",
    "inventory": "material_id",
    "sourcing_requests": "scenario_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the five input tables, read from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    @property
    def extract(self) -> DataFrame:
        """The raw order extract: every loaded revision, repeats included."""
        return read_table(self.spark, self.data_dir, "purchase_orders")
