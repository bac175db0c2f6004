"""Integrity report, approximate statistics, publishing, SQL access, preview and CSV round trip."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from supplyscope.plans import checks, common, publishing
from supplyscope.sources import csv_io
from tests.conftest import check_against_sql, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integrity_report(spark, folder):
    d = data_dir(folder)
    check_against_sql(checks.integrity_report(spark, d), checks.INTEGRITY_REPORT_SQL, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_error(spark, folder):
    d = data_dir(folder)
    got = {r.supplier_id: r for r in checks.supplier_delay_quantiles_approx(spark, d).collect()}
    exact, _ = duck(checks.SUPPLIER_DELAY_EXACT_SQL, d)
    assert set(got) == {row[0] for row in exact}
    for sid, n, delays in exact:
        r = got[sid]
        assert r.delivered_orders == n
        assert r.p50_delay_days <= r.p90_delay_days <= r.p99_delay_days
        for q, v in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days), (0.99, r.p99_delay_days)):
            ranks = [i + 1 for i, x in enumerate(delays) if x == v]
            assert ranks, (sid, q, v)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (sid, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_distinct_estimates(spark, folder):
    d = data_dir(folder)
    got = {r.order_month: r for r in checks.monthly_distinct_materials_approx(spark, d).collect()}
    exact, _ = duck(checks.MONTHLY_DISTINCT_EXACT_SQL, d)
    assert set(got) == {row[0] for row in exact}
    for month, lines, mats, sups in exact:
        r = got[month]
        assert r.order_lines == lines
        for est, ex in ((r.materials_est, mats), (r.suppliers_est, sups)):
            assert abs(est - ex) <= (1 if ex < 20 else 0.05 * ex), (month, est, ex)


def test_ad_hoc_sql_reads_published_views(spark, sf001):
    publishing.tables_publish(spark, sf001)
    assert publishing.is_published(spark, sf001)
    assert not publishing.is_published(spark, data_dir("odd"))
    rows = publishing.ad_hoc_sql(spark, sf001, "SELECT count(*) AS n FROM v_inventory_alert").collect()
    assert rows[0].n == spark.read.parquet(f"{sf001}/inventory.parquet").select("material_id").distinct().count()
    ranked = publishing.ad_hoc_sql(spark, sf001).collect()
    scores = [r.health_score for r in ranked]
    assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_preview(spark, folder):
    d = data_dir(folder)
    check_against_sql(publishing.table_preview(spark, d), publishing.TABLE_PREVIEW_SQL, d)
    with pytest.raises(ValueError):
        publishing.table_preview(spark, d, n=4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_export_round_trip(spark, folder):
    d = data_dir(folder)
    back = publishing.csv_export(spark, d)
    facts = common.facts(spark, d)
    assert back.columns == facts.columns
    assert back.count() == facts.count()
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0


def test_csv_keeps_awkward_strings(spark):
    # Made-up rows with separators, quotes, line breaks, padding and non-ASCII text.
    rows = [("a,b", 'say "hi"', dt.date(2024, 1, 2), 1.1), ("  padded  ", "line\nbreak", None, None),
            ("", None, dt.date(2025, 12, 31), 0.30000000000000004), ("Øresund ñandú 東京", "x", None, -2.5)]
    schema = "s1 string, s2 string, d date, x double"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-round-trip-") + "/out"
    csv_io.write_csv(df, path)
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_relations_are_listed_as_found(spark, sf001):
    publishing.publish(spark, sf001)
    publishing.publish(spark, sf001)
    found = {r.relation_name: (r.kind, r.column_names) for r in publishing.list_relations(spark, sf001).collect()}
    assert {n: kind for n, (kind, _) in found.items()} == {n: "table" for n in publishing.TABLES} | {n: "view" for n in publishing.VIEWS}
    assert found["forecast"][1] == sorted(publishing.catalog.run_sql(spark, "SELECT * FROM forecast").columns)
    spark.sql(f"DROP VIEW {publishing.catalog.DEFAULT_DATABASE}.v_inventory_alert")
    left = publishing.catalog.list_relations(spark, (*publishing.TABLES, *publishing.VIEWS))
    assert {r.relation_name for r in left.collect()} == found.keys() - {"v_inventory_alert"}
