"""Arrival audits: how far behind the newest event time each event arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.operators.joins import small_side


def late_events(arrivals: DataFrame, threshold_seconds: int = 60, slice_length: str = "1 minute") -> DataFrame:
    """Events arriving more than ``threshold_seconds`` behind the newest event time that their feed had before.

    ``arrivals`` has feed, arrived_at, arrival_id, event_time, ride_id and is_start.  Events arrive in the order of
    arrived_at, then arrival_id.  Each ``slice_length`` of arrivals finds its own newest times, and a small table
    of the slices' maxima carries in those from before, so that no feed has to pass through one task.
    Output: feed, ride_id, is_start, event_time, arrived_at, newest_before, behind_seconds.
    """
    sliced = arrivals.withColumn("_slice", F.window("arrived_at", slice_length)["start"])
    within = Window.partitionBy("feed", "_slice").orderBy("arrived_at", "arrival_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = sliced.groupBy("feed", "_slice").agg(F.max("event_time").alias("_max"))
    earlier = Window.partitionBy("feed").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = newest.select("feed", "_slice", F.max("_max").over(earlier).alias("_prior"))
    behind = (F.unix_micros("newest_before") - F.unix_micros("event_time")) / 1e6
    return (
        sliced.withColumn("_own", F.max("event_time").over(within))
        .join(small_side(prior), ["feed", "_slice"])
        .select("feed", "ride_id", "is_start", "event_time", "arrived_at", F.greatest("_own", "_prior").alias("newest_before"))
        .withColumn("behind_seconds", behind)
        .where(F.col("behind_seconds") > threshold_seconds)
    )
