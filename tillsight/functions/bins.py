"""Round-number histogram bins, exact in decimal and worked out by Spark within the query.

The step is the smallest number 1, 2 or 5 times a power of ten that splits the
span of the values into at most ``maxbins`` bins.  Edges are exact multiples of
the step, bins are closed on the left, and the last bin also holds the maximum,
so no boundary value slips into a neighbouring bin.
"""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE = "decimal(34,10)"
"""Type of bin edges: wide enough for any decimal(18,3) value, with room for exact sums and remainders."""

NICE_MULTIPLIERS = (1, 2, 5)
"""A step is one of these times an integer power of ten."""


def _edge(value: Decimal) -> Column:
    return F.lit(format(value, "f")).cast(EDGE)


def _steps(maxbins: int) -> Column:
    """All steps with the span that ``maxbins`` of them cover, the smallest first."""
    exact = Context(prec=80)
    steps = [Decimal(m).scaleb(k, exact) for k in range(-10, 18) for m in NICE_MULTIPLIERS]
    return F.array(*(F.struct(_edge(s).alias("step"), _edge(exact.multiply(s, Decimal(maxbins))).alias("covers")) for s in steps))


def bin_layout(values: DataFrame, column: str, maxbins: int) -> Column:
    """The layout for the non-NULL values of ``column``, as a scalar subquery: first edge, last bin's start and step.

    A zero span uses the magnitude of the minimum, or 1 when that is 0 too.
    """
    low, high = F.col("low"), F.col("high")
    span = F.when(high > low, high - low).when(low != 0, F.abs(low)).otherwise(F.lit(1)).cast(EDGE)
    bounds = values.agg(F.min(column).cast(EDGE).alias("low"), F.max(column).cast(EDGE).alias("high"))
    stepped = bounds.select("low", "high", F.get(F.filter(_steps(maxbins), lambda s: span <= s.covers), F.lit(0)).step.alias("step"))
    first = low - F.pmod(low, "step")
    last = F.greatest(high + F.pmod(-high, "step") - F.col("step"), first)
    return stepped.select(F.struct(first.alias("first"), last.alias("last"), "step").alias("layout")).scalar()


def bin_start(value: Column, layout: Column) -> Column:
    """The start of a value's bin; the maximum falls into the last bin."""
    exact = value.cast(EDGE)
    return F.least(exact - F.pmod(exact - layout.first, layout.step), layout.last).cast(EDGE)


def bin_end(start: Column, layout: Column) -> Column:
    return start + layout.step
