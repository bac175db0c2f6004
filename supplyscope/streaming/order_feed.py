"""Keep current orders and their reports up to date from the order extract as a stream.

The stream groups the extract by order and keeps each order's newest revision
in Spark's own keyed state. That state is the current-order table: a batch
touches only the orders it holds, an exact repeat or a lower revision changes
nothing however late it arrives, and no watermark is set, so no order is ever
forgotten. After a stop, the checkpoint brings state and read position back
together, so no revision is lost or counted twice.

Reports are ordinary aggregates over the state as the last finished batch left
it; they can be read while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.operators import reports
from supplyscope.operators.orders import EXTRACT_COLUMNS, enrich_orders
from supplyscope.sources import store
from supplyscope.sources.tables import PURCHASE_ORDERS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on the executors' disks, so it may outgrow their memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Rows compare by their first columns: the highest revision wins, then the latest load.
NEWEST_FIRST = ["revision", "loaded_at"]


def newest_revisions(extract_stream: DataFrame) -> DataFrame:
    """One row per order: its extract row with the highest revision so far."""
    row = F.struct(*NEWEST_FIRST, *[c for c in EXTRACT_COLUMNS if c not in NEWEST_FIRST])
    return extract_stream.groupBy("order_id").agg(F.max(row).alias("newest"))


def supplier_delay(facts: DataFrame) -> DataFrame:
    """Delivered and delayed orders per supplier, and the share delayed."""
    known = facts.filter(F.col("actual_delivery").isNotNull())
    counts = known.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("delivered_orders"),
                                              F.coalesce(F.sum("delayed"), F.lit(0)).alias("delayed_orders"))
    return counts.withColumn("delay_rate", F.col("delayed_orders") / F.col("delivered_orders"))


class OrderFeed:
    """One order-feed stream: its checkpoint folder and the tables its facts need."""

    def __init__(self, root: str, suppliers: DataFrame, materials: DataFrame):
        self.checkpoint = root.rstrip("/") + "/checkpoint"
        self.suppliers = suppliers
        self.materials = materials

    def run(self, extract_stream: DataFrame) -> None:
        """Process everything available now, resuming from the checkpoint, then stop."""
        spark = extract_stream.sparkSession
        chosen = spark.conf.get(STATE_STORE, None)
        spark.conf.set(STATE_STORE, chosen or ROCKSDB)
        try:
            query = (newest_revisions(extract_stream).writeStream
                     .outputMode("update")
                     .format("noop")  # the state is the result
                     .option("checkpointLocation", self.checkpoint)
                     .trigger(availableNow=True)
                     .start())
        finally:
            if chosen is None:
                spark.conf.unset(STATE_STORE)
        query.awaitTermination()

    def current_orders(self, spark: SparkSession) -> DataFrame:
        """The newest revision of every order, as the last finished batch left it."""
        if not store.exists(spark, self.checkpoint + "/state"):  # no batch has run
            return spark.createDataFrame([], PURCHASE_ORDERS)
        state = spark.read.format("statestore").load(self.checkpoint)
        return state.select("value.max.*").select(*EXTRACT_COLUMNS)

    def facts(self, spark: SparkSession) -> DataFrame:
        return enrich_orders(self.current_orders(spark), self.suppliers, self.materials)

    def kpis(self, spark: SparkSession) -> DataFrame:
        return reports.overview_kpis(self.facts(spark))

    def monthly_spend(self, spark: SparkSession) -> DataFrame:
        return reports.monthly_spend(self.facts(spark))

    def supplier_delay(self, spark: SparkSession) -> DataFrame:
        return supplier_delay(self.facts(spark))


def read_extract_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract files in ``folder`` (optionally only those matching ``file_glob``) as a stream.

    New files dropped into the folder are picked up by later runs; the
    checkpoint records which files were already read.
    """
    reader = spark.readStream.schema(PURCHASE_ORDERS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
