"""Exact money arithmetic on decimal columns.

Sums of ``decimal(18,3)`` prices are exact in Spark.  Means and shares are
rounded here from the exact sum and count with integer division, so a value is
rounded once, half away from zero, and never passes through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.schemas import MONEY, PERCENT, REVENUE


def exact_sum(col: str | Column) -> Column:
    """Exact sum of a price column as ``decimal(28,3)``; NULL when no value is present."""
    return F.sum(col).cast(REVENUE)


def round_money(value: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero to ``scale`` places, as ``decimal(28, scale)``."""
    return F.round(value, scale).cast(MONEY if scale == 2 else f"decimal(28,{scale})")


def rounded_quotient(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals, exactly.

    ``total`` is a decimal or integer column, ``count`` a positive integer column.
    The quotient is NULL when ``count`` is 0 or either side is NULL.
    """
    factor = F.lit(10**scale).cast("decimal(20,0)")
    magnitude = F.abs(total) * factor
    twice_count = count.cast("decimal(20,0)") * 2
    units = F.call_function("div", magnitude * 2 + count.cast("decimal(20,0)"), twice_count)
    signed = F.when(total < 0, -units).otherwise(units)
    value = signed.cast("decimal(38,0)") / factor
    return F.when(count > 0, value.cast(f"decimal(28,{scale})"))


def exact_mean_money(col: str | Column) -> Column:
    """Mean of the non-NULL values of a price column, rounded to cents exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return rounded_quotient(F.sum(c), F.count(c), 2)


def percent_of(count: Column, denominator: Column, precision: int = 5) -> Column:
    """``count / denominator * 100`` rounded half away from zero to two decimals.

    The default ``decimal(5,2)`` holds shares of a real total (at most 100.00); a
    fixed denominator smaller than the table needs a wider ``precision``.
    """
    share = rounded_quotient(count.cast("decimal(38,0)") * 100, denominator, 2)
    return share.cast(PERCENT if precision == 5 else f"decimal({precision},2)")


def money_text(value: Column) -> Column:
    """Money as display text with thousands separators and two decimals ('1,234.50').

    For presentation only: the text cannot be summed or compared as a number.
    """
    return F.format_number(value, 2)
