"""Helpers for Spark SQL's higher-order array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    An array that a lambda reads for each element would otherwise be computed
    again for each element, once the optimiser has merged the projections.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
