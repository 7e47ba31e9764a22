"""Announces each hour's best-tipped driver soon after the hour, and corrects it when fares arrive late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripstack.functions.money import cents
from tripstack.functions.timecols import epoch_millis
from tripstack.schemas import FARES
from tripstack.streaming.runner import read_event_stream, run_for_each_batch

GRACE = "60 seconds"
_TIPS = "decimal(22,2)"


def _sums(fares: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per hour and driver: tips and fares, those that arrived in time counted apart, and the latest arrival."""
    arrived = arrivals.where(F.col("feed") == "fare").groupBy("ride_id").agg(F.min("arrived_at").alias("arrived_at"))
    hour_end = F.window("event_time", "1 hour")["end"]
    tip = F.coalesce(cents("tip"), F.lit(0).cast("decimal(12,2)"))
    known = fares.dropDuplicates(["ride_id"]).join(arrived, "ride_id", "left").withColumn("hour_end", hour_end)
    in_time = F.coalesce(F.col("arrived_at") <= F.col("hour_end") + F.expr(f"INTERVAL {GRACE}"), F.lit(True))
    return known.groupBy("hour_end", "driver_id").agg(
        F.sum(F.when(in_time, tip)).cast(_TIPS).alias("tips_in_time"),
        F.sum(tip).cast(_TIPS).alias("tips"),
        F.count_if(~in_time).alias("late_fares"),
        F.max(F.coalesce("arrived_at", "event_time")).alias("seen"),
    )


def _leader(tips: str) -> Column:
    """The driver with the largest sum, ties to the smallest id; null if no driver has one."""
    order = F.when(F.col(tips).isNotNull(), F.struct(F.col(tips), -F.col("driver_id")))
    return F.max_by(F.struct("driver_id", F.col(tips).alias("tips")), order)


def _leaders(sums: DataFrame) -> DataFrame:
    tops = sums.groupBy("hour_end").agg(_leader("tips_in_time").alias("announced"), _leader("tips").alias("top"), F.sum("late_fares").alias("late_fares"))
    return tops.select(
        "hour_end", epoch_millis("hour_end").alias("window_end_ms"), F.col("announced.driver_id").alias("announced_driver_id"),
        F.col("announced.tips").alias("announced_tips"), "top.driver_id", "top.tips", "late_fares",
    )


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for each key."""
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row")).select(*keys, "row.*")


def tip_leader_corrections(spark: SparkSession, fares_src: str, arrivals: DataFrame, out_dir: str, **source) -> DataFrame:
    """Per hour: the leader announced GRACE after its end, and the leader over all fares that have come since.

    ``arrivals`` tells when each fare reached the feed; a fare it doesn't know counts as in time.  Each batch
    writes what is new to ``news/batch=<id>``: hours announced for the first time, and hours whose leader, sum or
    number of late fares changed.  An hour is announced once a fare seen later than GRACE after its end shows
    that it is over.  A batch that runs again after a stop rewrites its own folders, so nothing is lost or repeated.
    """
    sums_dir, news_dir, clock_dir = (f"{out_dir}/{name}" for name in ("sums", "news", "clock"))

    def before(path: str, batch_id: int, like: DataFrame) -> DataFrame:
        schema = StructType([*like.schema.fields, StructField("batch", LongType())])
        return spark.read.schema(schema).parquet(path).where(F.col("batch") < batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        batch.write.mode("overwrite").parquet(f"{sums_dir}/{part}")
        changed = spark.read.schema(batch.schema).parquet(f"{sums_dir}/{part}")
        first = batch_id == 0
        clock = changed.agg(F.unix_micros(F.max("seen")).alias("seen"))
        then = None if first else before(clock_dir, batch_id, clock).agg(F.max("seen")).first()[0]
        clock = clock.select(F.greatest("seen", F.lit(then).cast("long")).alias("seen"))
        clock.write.mode("overwrite").parquet(f"{clock_dir}/{part}")
        now = clock.first()[0]
        over = lambda time: F.unix_micros(F.col("hour_end") + F.expr(f"INTERVAL {GRACE}")) < F.lit(time).cast("long")
        # Hours with new fares, and those that were not over before.
        sums = before(sums_dir, batch_id + 1, changed)
        hours = changed.select("hour_end")
        if then is not None:
            hours = hours.union(sums.where(~over(then)).select("hour_end"))
        due = hours.where(over(now)).distinct()
        news = _leaders(_latest(sums.join(due, "hour_end", "left_semi"), ["hour_end", "driver_id"]))
        if not first:
            told = _latest(before(news_dir, batch_id, news), ["hour_end"]).select(*news.columns)
            news = news.exceptAll(told)
        news.write.mode("overwrite").parquet(f"{news_dir}/{part}")

    stream = _sums(read_event_stream(spark, fares_src, FARES, **source), arrivals)
    run_for_each_batch(stream, publish, f"{out_dir}/checkpoint")
    return _latest(spark.read.parquet(news_dir), ["hour_end"]).drop("hour_end")
