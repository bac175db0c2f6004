"""Each job against the SQL statement of what it computes, on sf0.01 and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so they exercise
the null and duplicate rules that the regular tables rarely hit.
"""

from __future__ import annotations

import pytest

from supplyscope.plans import  reporting, sourcing
from tests.conftest import check_against_sql, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cost_breakdown_parts(spark, folder):
    d = data_dir(folder)
    df = sourcing.cost_breakdown(spark, d)
    assert df.filter("explanation IS NULL").count() == 0
    check_against_sql(df.drop("explanation"), sourcing.COST_BREAKDOWN_PARTS_SQL, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spend_pivot_matches_long_form(spark, folder):
    d = data_dir(folder)
    piv = reporting.spend_pivot(spark, d)
    expected, _ = duck(reporting.SUPPLIER_MONTH_SPEND_SQL, d)
    long = {(name, month): value for name, month, value in expected}
    months = piv.columns[1:]
    assert months == sorted({m for _, m in long})
    rows = piv.collect()
    assert len(rows) == len({n for n, _ in long})
    for r in rows:
        for m in months:
            assert abs(r[m] - long.get((r.supplier_name, m), 0.0)) < 1e-6
