"""Calendar periods of a survey date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_of(date: Column | str) -> Column:
    """Half-year of a date: 1 for January to June, 2 for July to December."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2))


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "month")


def period_index(year: Column | str, half: Column | str) -> Column:
    """Consecutive integer per half-year, so that the previous half is index - 1."""
    y = F.col(year) if isinstance(year, str) else year
    h = F.col(half) if isinstance(half, str) else half
    return y * 2 + (h - 1)
