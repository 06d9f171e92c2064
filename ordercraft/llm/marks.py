"""A filter of fixed size for 64-bit ids, to skip most rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23


def marks_of(ids: DataFrame) -> np.ndarray:
    """Bits, packed in bytes, that are set at the lowest bits of every value of the first column; by chance, other ids may share them.

    The more ids there are, the fewer rows it skips, but it never skips one of
    theirs, and it never grows.
    """
    words = ids.select(F.col(ids.columns[0]).alias("id")).select(F.expr(f"id & {(1 << BITS) - 1}").alias("at")).groupBy(
        F.expr("at div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 32 as int)))").alias("marks"))
    found = words.toPandas()
    marks = np.zeros((1 << BITS) // 32, "<u4")
    marks[found["word"].to_numpy(np.int64)] = found["marks"].to_numpy(np.int64)
    return marks.view(np.uint8)


def marked(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id may be among those marked."""
    at = ids.astype(np.int64, copy=False) & (8 * len(marks) - 1)
    return marks[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
