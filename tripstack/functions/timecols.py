"""Time arithmetic on timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_minutes(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (negative if reversed)."""
    return F.timestamp_diff("MINUTE", F.col(start), F.col(end))


def epoch_millis(ts) -> Column:
    """Milliseconds since 1970-01-01 UTC of a timestamp column."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
