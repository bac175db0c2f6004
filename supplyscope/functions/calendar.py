"""Calendar lookups: weather risk, seasonal demand, season and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chance that weather delays a delivery, by calendar month January..December.
WEATHER_RISK = (0.10, 0.10, 0.05, 0.05, 0.10, 0.35, 0.40, 0.35, 0.25, 0.15, 0.10, 0.10)

# Weather risk used when a month is missing or outside 1..12.
DEFAULT_WEATHER_RISK = 0.1

# Seasonal demand multiplier on base demand, by calendar month January..December.
DEMAND_MULTIPLIER = (0.85, 0.80, 0.90, 0.95, 1.00, 1.05, 1.00, 1.10, 1.15, 1.30, 1.40, 1.35)

# Three-letter month names, January..December.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Months of the peak ordering season; every other month is 'Normal'.
PEAK_MONTHS = (10, 11, 12)


def _lookup(values: tuple, month: Column) -> Column:
    """Value for month 1..12; null for a null or out-of-range month (index 0 included)."""
    m = month.cast("int")
    return F.when(m.between(1, len(values)), F.element_at(F.array(*[F.lit(v) for v in values]), m))


def weather_risk(month: Column, default: float | None = None) -> Column:
    """Weather risk of a month; ``default`` (or null) when the month is invalid."""
    risk = _lookup(WEATHER_RISK, month)
    return risk if default is None else F.coalesce(risk, F.lit(default))


def month_name(month: Column) -> Column:
    return _lookup(MONTH_NAMES, month)


def season(month: Column) -> Column:
    """'Peak' for October..December, 'Normal' otherwise; null month stays null."""
    return F.when(month.isNull(), F.lit(None)).when(
        month.isin(*PEAK_MONTHS), F.lit("Peak")).otherwise(F.lit("Normal"))


def month_label(d: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")
