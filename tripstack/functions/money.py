"""Money amounts: float inputs are rounded to cents before any sum, so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount) -> Column:
    """The amount rounded half away from zero to a decimal with two places."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c.cast("double"), 2).cast("decimal(12,2)")
