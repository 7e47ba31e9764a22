"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; past ``max_rows`` the planner
    keeps a shuffled join (sort-merge, with adaptive skew handling)."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df
