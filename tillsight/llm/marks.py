"""Marks of many hashes in little memory: tasks pass over what has no mark before they shuffle the rest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def marks_of(hashes: DataFrame, column: str = "run") -> np.ndarray:
    """2**27 bits, of which the upper bits of each hash name one that is set.  Few other hashes meet a set bit."""
    bit = F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, 37) & 63 as int))")).alias("bits")
    found = hashes.groupBy(F.shiftrightunsigned(column, 43).alias("place")).agg(bit).toArrow()
    marks = np.zeros(1 << 21, np.uint64)
    marks[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return marks


def marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each hash meets a set bit."""
    return (marks[hashes >> np.uint64(43)] >> ((hashes >> np.uint64(37)) & np.uint64(63)) & np.uint64(1)).astype(bool)
