"""Streaming jobs: the current-order table and continuously maintained reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscope.plans.common import dataset_root, tables, with_facts
from supplyscope.sources.fingerprint import input_fingerprint
from supplyscope.streaming.order_feed import OrderFeed, read_extract_stream


# Bumped when the stream's plan or state changes, so a checkpoint
# written by an incompatible version is never resumed.
ORDER_FEED_VERSION = 5


def order_feed(spark: SparkSession, data_dir: str) -> OrderFeed:
    """Run the order-feed stream of this dataset over everything available, then return it.

    The extract may be one file or a folder of part files. A stream never reads a
    path twice, so a replaced extract starts a stream of its own; an unchanged one
    resumes where the last run ended.
    """
    t = tables(spark, data_dir)
    files = input_fingerprint(spark, data_dir, ("purchase_orders",))
    root = dataset_root(spark, data_dir) + f"/streams/order_feed-v{ORDER_FEED_VERSION}-{files}"
    feed = OrderFeed(root, t.suppliers, t.materials)
    # A stream source takes a glob for a single file as well as for a folder.
    feed.run(read_extract_stream(spark, f"{data_dir.rstrip('/')}/purchase_orders.parque[t]"))
    return feed


def order_feed_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_feed(spark, data_dir).current_orders(spark)


def order_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_feed(spark, data_dir).kpis(spark)


def monthly_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_feed(spark, data_dir).monthly_spend(spark)


def supplier_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_feed(spark, data_dir).supplier_delay(spark)


# Delivered and delayed orders per supplier over current facts: the stream's final state.
SUPPLIER_DELAY_STREAM_SQL = with_facts("""
SELECT supplier_id, CAST(count(*) AS BIGINT) AS delivered_orders, CAST(sum(delayed) AS BIGINT) AS delayed_orders,
       sum(delayed) / count(*) AS delay_rate
FROM facts WHERE actual_delivery IS NOT NULL GROUP BY supplier_id
""")
