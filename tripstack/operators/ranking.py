"""Ordered numbering and previous-row lookups within groups that may be very large.

A window partitioned by the group sends each whole group to one task, so one hot
key (a busy station, a heavily used bike) would serialise the job.  Here rows are
range-partitioned on (group, order): a hot group is split across many partitions
by its order keys.  Each (partition, group) slice is numbered on its own, and a
small table with one row per slice (at most partitions + groups rows) carries the
counts and last rows of earlier slices into the next ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.operators.joins import small_side


def _parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sliced(df: DataFrame, group: str, order: list[str], parts: int | None) -> DataFrame:
    """Rows tagged with their range slice, written once to the shared checkpoint folder.

    The range bounds come from a sample of the input, and shuffled input does not
    arrive in a fixed order, so the slices are fixed once and read by every branch.
    """
    parts = parts or _parts(df.sparkSession)
    ranged = df.repartitionByRange(parts, F.col(group), *[F.col(c) for c in order])
    return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint()


def sequence_within(
    df: DataFrame, group: str, order: list[str], name: str = "seq", parts: int | None = None
) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each ``group`` in ``order`` (which must be unique per group)."""
    parts = parts or _parts(df.sparkSession)
    keys = [F.col(group), *[F.col(c) for c in order]]
    # Row ids count up within a partition, so in sorted partitions they give each row's place.
    placed = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_slice", F.shiftright("_id", 33))
    counts = placed.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_slice", F.col(group).alias("_group"), (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_off")
    )
    same = (placed["_slice"] == offsets["_slice"]) & F.col(group).eqNullSafe(F.col("_group"))
    out = placed.join(small_side(offsets), same)
    return out.select(*df.columns, (F.col("_id") + F.col("_off")).alias(name))


def with_previous(
    df: DataFrame, group: str, order: list[str], columns: list[str], prefix: str = "prev_", parts: int | None = None
) -> DataFrame:
    """Adds ``prefix + c`` for each of ``columns``: the value on the previous row of the
    same group in ``order`` (null on the group's first row)."""
    sliced = _sliced(df, group, order, parts)
    w = Window.partitionBy("_slice", group).orderBy(*order)
    local = sliced.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in columns],
    )
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    last = sliced.groupBy("_slice", group).agg(
        F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    prior = Window.partitionBy(group).orderBy("_slice")
    carry = last.select("_slice", group, F.lag("_last").over(prior).alias("_carry"))
    out = local.join(small_side(carry), ["_slice", group], "left")
    first: Column = F.col("_rn") == 1
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")))
    return out.drop("_slice", "_rn", "_carry")
