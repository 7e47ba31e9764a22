"""Writing finished reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report_parquet(df: DataFrame, path: str, mode: str = "error") -> str:
    """Save ``df`` as Parquet at ``path``; the default mode fails if the target exists."""
    df.write.mode(mode).parquet(path)
    return path
