"""Measure expressions shared by the reports.

Money sums stay exact decimals; percentages are computed on decimals and rounded
half away from zero to two places before becoming doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..tables import SUM_MONEY


def money_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM_MONEY)


def units_sum(col: str | Column = "quantity") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("bigint"))


def orders_count(col: str = "order_id") -> Column:
    return F.count_distinct(F.col(col))


def ratio2(part: Column, whole: Column, times: int = 1) -> Column:
    """times * part / whole as a double, rounded half away from zero to two places.

    Whole numbers of hundredths are counted exactly, so nothing is rounded twice.
    Null when ``whole`` is 0 or null.
    """
    size = F.abs(F.when(whole != 0, whole))
    hundredths = F.call_function("div", F.abs(part) * F.lit(200 * times) + size, size * F.lit(2))
    return F.signum(part).cast("int") * F.signum(whole).cast("int") * hundredths / F.lit(100.0)


def pct_of(part: Column, whole: Column) -> Column:
    """part as a percentage of whole, rounded to two places; null when whole is 0 or null."""
    return ratio2(part, whole, 100)
