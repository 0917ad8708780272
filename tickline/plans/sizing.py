"""Checked broadcasts: a side is broadcast only after its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule tables and other dimension sides above this many rows are left to the
# planner (sort-merge or adaptive broadcast) instead of being forced to broadcast.
MAX_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` for a shuffled join."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
