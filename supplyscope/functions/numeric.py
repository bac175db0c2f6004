"""Rounding and money arithmetic that give the same answer on every partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so totals do not depend on the order rows meet.
MONEY = "decimal(38,2)"


def round_half_even(c: Column, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals, scaling first.

    ``bround(x, 2)`` works on the exact decimal expansion of the binary double,
    whereas scaling by 10**places first rounds the value a person reads; the
    scaled form is what the published figures use.
    """
    if places == 0:
        return F.bround(c, 0)
    scale = F.lit(10.0 ** places)
    return F.bround(c * scale, 0) / scale


def money_sum(c: Column) -> Column:
    """Exact sum of two-decimal amounts, returned as double; null when nothing is summed."""
    return F.sum(c.cast(MONEY)).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
