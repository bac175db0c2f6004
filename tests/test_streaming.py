"""The order-feed stream over many small batches, with a stop and restart half-way."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from supplyscope.operators import reports
from supplyscope.operators.orders import current_orders, enrich_orders
from supplyscope.plans import common, orders, reporting, streams
from supplyscope.sources.tables import PURCHASE_ORDERS, read_table
from supplyscope.streaming.order_feed import OrderFeed, read_extract_stream
from tests.conftest import check_against_sql, data_dir, same_rows


@pytest.fixture(scope="module")
def split_extract(spark):
    """The odd extract written as one file per load month, in load order, in two halves."""
    d = data_dir("odd")
    extract = read_table(spark, d, "purchase_orders").withColumn("_m", F.date_format("loaded_at", "yyyy-MM"))
    months = sorted(r._m for r in extract.select("_m").distinct().collect())
    root = tempfile.mkdtemp(prefix="order-feed-")
    src = root + "/incoming"
    first, second = months[: len(months) // 2], months[len(months) // 2:]
    for i, m in enumerate(months):
        extract.filter(F.col("_m") == m).drop("_m").coalesce(1).write.mode("overwrite").parquet(f"{root}/staged/{i:03d}")
    return d, root, src, first, second, months


def _drop(spark, root, src, idx):
    files = spark.read.parquet(f"{root}/staged/{idx:03d}")
    files.coalesce(1).write.mode("append").parquet(src)


def test_restart_gives_the_batch_result(spark, split_extract):
    d, root, src, first, second, months = split_extract
    t = common.tables(spark, d)
    feed = OrderFeed(root + "/feed", t.suppliers, t.materials)
    for i in range(len(first)):
        _drop(spark, root, src, i)
    feed.run(read_extract_stream(spark, src, max_files_per_trigger=2))
    # Between two runs the reports already show the orders seen so far.
    seen = current_orders(read_table(spark, d, "purchase_orders").filter(F.date_format("loaded_at", "yyyy-MM").isin(first)))
    same_rows([tuple(r) for r in feed.current_orders(spark).collect()], [tuple(r) for r in seen.collect()])
    same_rows([tuple(r) for r in feed.kpis(spark).collect()],
              [tuple(r) for r in reports.overview_kpis(enrich_orders(seen, t.suppliers, t.materials)).collect()])
    # A new run of the same job resumes from its checkpoint with the files added since.
    for i in range(len(first), len(months)):
        _drop(spark, root, src, i)
    feed2 = OrderFeed(root + "/feed", t.suppliers, t.materials)
    feed2.run(read_extract_stream(spark, src, max_files_per_trigger=2))
    check_against_sql(feed2.current_orders(spark), orders.PURCHASE_ORDER_LOAD_SQL, d)
    check_against_sql(feed2.kpis(spark), reporting.OVERVIEW_KPIS_SQL, d)
    check_against_sql(feed2.monthly_spend(spark), reporting.MONTHLY_SPEND_SQL, d)
    check_against_sql(feed2.supplier_delay(spark), streams.SUPPLIER_DELAY_STREAM_SQL, d)
    # Running again with nothing new changes nothing.
    before = [tuple(r) for r in feed2.kpis(spark).collect()]
    feed2.run(read_extract_stream(spark, src))
    same_rows([tuple(r) for r in feed2.kpis(spark).collect()], before)


def test_registered_stream_jobs(spark, sf001):
    check_against_sql(streams.order_feed_stream_load(spark, sf001), orders.PURCHASE_ORDER_LOAD_SQL, sf001)
    check_against_sql(streams.order_kpis_stream(spark, sf001), reporting.OVERVIEW_KPIS_SQL, sf001)
    check_against_sql(streams.monthly_spend_stream(spark, sf001), reporting.MONTHLY_SPEND_SQL, sf001)
    check_against_sql(streams.supplier_delay_stream(spark, sf001), streams.SUPPLIER_DELAY_STREAM_SQL, sf001)


def test_load_and_stream_read_part_files_and_a_replaced_extract(spark, tmp_path):
    d = str(tmp_path / "data")
    for name in ("suppliers", "materials"):
        read_table(spark, data_dir("odd"), name).write.parquet(f"{d}/{name}.parquet")
    extract = read_table(spark, data_dir("odd"), "purchase_orders")
    for rows in (extract.filter("supplier_id < 'S5'"), extract, extract.filter("supplier_id >= 'S5'")):
        rows.repartition(3).write.mode("overwrite").parquet(f"{d}/purchase_orders.parquet")
        assert streams.order_feed_stream_load(spark, d).count() == common.compute_current(spark, d).count() > 0
        for _ in range(2):
            same_rows([tuple(r) for r in orders.purchase_order_load(spark, d).collect()],
                      [tuple(r) for r in common.compute_current(spark, d).collect()])
        same_rows([tuple(r) for r in streams.order_kpis_stream(spark, d).collect()],
                  [tuple(r) for r in reporting.overview_kpis(spark, d).collect()])


def test_a_feed_without_files_is_empty(spark, tmp_path):
    t = common.tables(spark, data_dir("odd"))
    feed = OrderFeed(str(tmp_path / "feed"), t.suppliers, t.materials)
    (tmp_path / "incoming").mkdir()
    feed.run(read_extract_stream(spark, str(tmp_path / "incoming")))
    assert feed.current_orders(spark).count() == 0
    assert feed.kpis(spark).first().total_orders == 0


def test_late_and_repeated_revisions_change_nothing(spark, tmp_path):
    t = common.tables(spark, data_dir("odd"))
    feed = OrderFeed(str(tmp_path / "feed"), t.suppliers, t.materials)
    for revision in (None, 2, 1, 2, 3):
        row = {"order_id": "a", "revision": revision, "quantity": 10 * (revision or 0)}
        spark.createDataFrame([tuple(row.get(f.name) for f in PURCHASE_ORDERS.fields)], PURCHASE_ORDERS
                              ).write.mode("append").parquet(str(tmp_path / "incoming"))
        feed.run(read_extract_stream(spark, str(tmp_path / "incoming")))
        got = [(r.revision, r.quantity) for r in feed.current_orders(spark).collect()]
        assert got == {None: [(None, 0)], 1: [(2, 20)], 2: [(2, 20)], 3: [(3, 30)]}[revision]
