"""Reproducible pseudo-random draws as Column expressions.

A draw is a hash of (seed, field name, row index), so it depends on nothing but
those three values: the same parameters give the same rows however the work is
split into partitions or micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_hash(seed: int, field: str, index: Column) -> Column:
    """64-bit hash of the seed, the field name and the row index."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(field), index.cast("bigint"))


def uniform_int(seed: int, field: str, index: Column, low: int, high: int) -> Column:
    """Whole number drawn uniformly from ``low`` to ``high`` inclusive, as bigint."""
    width = high - low + 1
    return F.pmod(draw_hash(seed, field, index), F.lit(width).cast("bigint")) + F.lit(low).cast(
        "bigint"
    )


def uniform_choice(seed: int, field: str, index: Column, values: list) -> Column:
    """One of ``values`` drawn uniformly (the list is inlined as an array literal)."""
    pick = uniform_int(seed, field, index, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), pick.cast("int"))
