"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("purchase_orders", "suppliers", "materials", "inventory", "sourcing_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("supplyscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="supplyscope-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(sql: str, folder: str):
    """Rows of a DuckDB statement over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:.6e}")
                 for v in row)


def same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of row tuples as multisets, floats within tolerance."""
    a = sorted(([_norm(v) for v in r] for r in left), key=_key)
    b = sorted(([_norm(v) for v in r] for r in right), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert va == vb, (ra, rb)


def check_against_sql(df, sql: str, folder: str, rel=1e-9, abs_tol=1e-9):
    """Assert a DataFrame has the same columns and rows as a DuckDB statement."""
    expected, cols = duck(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    same_rows(got, expected, rel, abs_tol)
