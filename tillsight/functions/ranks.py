"""Exact medians by rank, without gathering the distinct values in one place.

Values are counted first, then the counts are summed over ranges of nearby values.  The sums tell in which range the
middle rank lies, and only the values of that range are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_FACTOR_E = 64
"""How finely the values are cut: the upper end of a range is about 1.6 % above its lower end."""


def value_range(value: Column) -> Column:
    """The number of a value's range; larger values never have a smaller number.  A few thousand hold every price."""
    size = F.floor(F.log1p(F.abs(value.cast("double"))) * RANGES_PER_FACTOR_E)
    return F.coalesce(F.when(value < 0, -size - 1).otherwise(size), F.lit(0))


def median_of_counts(counts: DataFrame, value: str, count: str) -> DataFrame:
    """One row: ``median``, a double, of non-NULL values that occur ``count`` times; of an even number the mean of the two
    in the middle, and NULL when there are none.  ``counts`` has one row per distinct value.

    NULLs are given no weight instead of being filtered out: a filter would be pushed below the count and keep Spark from
    reusing one count for both steps, and for the caller's other figures.
    """
    weight = F.when(F.col(value).isNull(), 0).otherwise(F.col(count))
    held = counts.select(F.col(value).alias("v"), weight.alias("n"), value_range(F.col(value)).alias("range"))
    sizes = held.groupBy("range").agg(F.sum("n").alias("size"))
    so_far, everything = Window.orderBy("range"), Window.partitionBy()  # one row per range
    total = F.sum("size").over(everything)
    middle = (
        sizes.select(
            "range",
            (F.sum("size").over(so_far) - F.col("size")).alias("before"),
            "size",
            F.floor((total + 1) / 2).alias("lower"),
            F.floor(total / 2 + 1).alias("upper"),
        )
        .where((F.col("before") < F.col("upper")) & (F.col("before") + F.col("size") >= F.col("lower")))
        .drop("size")
    )
    last = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("v"))
    ranked = held.join(F.broadcast(middle), "range").select("v", "n", last.alias("last"), "lower", "upper")  # at most two ranges
    chosen = ranked.where((F.col("last") >= F.col("lower")) & (F.col("last") - F.col("n") < F.col("upper")))
    return chosen.agg(((F.min("v").cast("double") + F.max("v").cast("double")) / 2).alias("median"))
