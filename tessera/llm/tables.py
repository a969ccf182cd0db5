"""Joins with tables that are usually, but not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table of short rows is sent to every executor.
MOST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``most`` rows, else without one.

    The rows are counted first, so ``table`` should be stored or cheap to compute.
    """
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table
