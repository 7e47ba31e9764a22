"""The stream jobs.  Each takes source folder(s) and an output folder and returns its
result table as read back from the sink.

``max_delay`` bounds how far an event may lie behind the newest one read before it.  It
has no default, since only the feed's owner knows it; a job fails if a later row comes.
The failure lasts: the row is lost to
the output folder, so every later call with that folder fails too.  Jobs without ``max_delay`` count rows
however late they are.  Further
arguments choose how the source is read: ``fmt``, and ``max_files_per_trigger`` to bound a
micro-batch (see ``runner.read_event_stream``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions.geo import CITY_BOX, Box
from tripstack.operators import rides as R
from tripstack.operators import tags as T
from tripstack.schemas import FARES, POST_LINES, RIDES
from tripstack.sources import posts as P
from tripstack.streaming.runner import read_event_stream, run_for_each_batch, run_to_sink


def _run(stream: DataFrame, out_dir: str, **kw) -> DataFrame:
    sink = run_to_sink(stream, f"{out_dir}/sink", f"{out_dir}/checkpoint", **kw)
    return stream.sparkSession.read.parquet(sink)


def _rides(spark: SparkSession, src: str, delay: str, **source) -> DataFrame:
    return R.with_event_time(read_event_stream(spark, src, RIDES, **source), delay)


def _fares(spark: SparkSession, src: str, delay: str, **source) -> DataFrame:
    return R.with_event_time(read_event_stream(spark, src, FARES, **source), delay)


def archive_stream(spark: SparkSession, src: str, out_dir: str, schema, **source) -> DataFrame:
    """Land every arriving event row in a Parquet table, exactly once."""
    return _run(read_event_stream(spark, src, schema, **source), out_dir)


def archive_ride_stream(spark: SparkSession, rides_src: str, out_dir: str, **source) -> DataFrame:
    return archive_stream(spark, rides_src, out_dir, RIDES, **source)


def archive_fare_stream(spark: SparkSession, fares_src: str, out_dir: str, **source) -> DataFrame:
    return archive_stream(spark, fares_src, out_dir, FARES, **source)


def hourly_taxi_report(spark: SparkSession, rides_src: str, fares_src: str, out_dir: str, box: Box = CITY_BOX, **source) -> DataFrame:
    """Hourly city report over all events that have arrived: rides, fares, takings, tips and the best-tipped driver.

    Both streams land in Parquet tables below ``out_dir``, and the report reads those, so that rows
    count however late they come.
    """
    rides = archive_ride_stream(spark, rides_src, f"{out_dir}/rides", **source)
    return R.hourly_report(rides, archive_fare_stream(spark, fares_src, f"{out_dir}/fares", **source), box)


def ride_cleansing(spark: SparkSession, rides_src: str, out_dir: str, box: Box = CITY_BOX, **source) -> DataFrame:
    """Ride events starting and ending inside the city box."""
    return _run(R.cleanse_rides(read_event_stream(spark, rides_src, RIDES, **source), box), out_dir)


def ride_start_events(spark: SparkSession, rides_src: str, out_dir: str, **source) -> DataFrame:
    """Start events only."""
    return _run(R.ride_starts(read_event_stream(spark, rides_src, RIDES, **source)), out_dir)


def withheld_ride_starts(spark: SparkSession, rides_src: str, out_dir: str, modulus: int = 1000, **source) -> DataFrame:
    """Start events, with rides whose id is a multiple of ``modulus`` withheld."""
    return _run(R.withhold_rides(read_event_stream(spark, rides_src, RIDES, **source), modulus), out_dir)


def dedupe_ride_events(spark: SparkSession, rides_src: str, out_dir: str, **source) -> DataFrame:
    """One row per (ride_id, is_start): the first arrival; all repeats are dropped."""
    return _run(read_event_stream(spark, rides_src, RIDES, **source).dropDuplicates(["ride_id", "is_start"]), out_dir)


def hourly_driver_tips(spark: SparkSession, fares_src: str, out_dir: str, max_delay: str, **source) -> DataFrame:
    """Tip sums per driver per event-time hour, each hour emitted once it is closed."""
    fares = R.drop_repeats(_fares(spark, fares_src, max_delay, **source), ["ride_id"])
    return _run(R.hourly_tips(fares), out_dir)


def hourly_top_tipper(spark: SparkSession, fares_src: str, out_dir: str, max_delay: str, **source) -> DataFrame:
    """The top-tipped driver of each event-time hour, emitted once the hour is closed."""
    fares = R.drop_repeats(_fares(spark, fares_src, max_delay, **source), ["ride_id"])
    return _run(R.hourly_top_tipper(fares), out_dir)


def rides_per_hour(
    spark: SparkSession, rides_src: str, out_dir: str, max_delay: str, box: Box = CITY_BOX,
    **source,
) -> DataFrame:
    """Start events inside the city per event-time hour, emitted once the hour is closed."""
    rides = R.drop_repeats(_rides(spark, rides_src, max_delay, **source), ["ride_id", "is_start"])
    return _run(R.rides_per_hour(rides, box), out_dir)


def approx_drivers_per_hour(spark: SparkSession, fares_src: str, out_dir: str, max_delay: str, **source) -> DataFrame:
    """Estimated distinct drivers paid per event-time hour."""
    return _run(R.drivers_per_hour(_fares(spark, fares_src, max_delay, **source)), out_dir)


def driver_shifts(spark: SparkSession, rides_src: str, out_dir: str, max_delay: str, gap: str = "30 minutes", **source) -> DataFrame:
    """Shifts per driver: runs of start events with no gap longer than ``gap``."""
    starts = R.ride_starts(R.drop_repeats(_rides(spark, rides_src, max_delay, **source), ["ride_id", "is_start"]))
    return _run(R.driver_shifts(starts, gap), out_dir)


def ride_durations(spark: SparkSession, rides_src: str, out_dir: str, **source) -> DataFrame:
    """Seconds between the start and end event of every ride having both."""
    rides = read_event_stream(spark, rides_src, RIDES, **source)
    return _run(R.ride_durations(R.ride_starts(rides), rides.where(~F.col("is_start"))), out_dir)


def rides_with_fares(spark: SparkSession, rides_src: str, fares_src: str, out_dir: str, **source) -> DataFrame:
    """Ride starts paired with their fares, with no time limit between the two."""
    starts = R.ride_starts(read_event_stream(spark, rides_src, RIDES, **source))
    return _run(R.rides_with_fares(starts, read_event_stream(spark, fares_src, FARES, **source)), out_dir)


def reconcile_rides_fares(
    spark: SparkSession,
    rides_src: str,
    fares_src: str,
    out_dir: str,
    max_delay: str,
    tolerance: str = "60 seconds",
    modulus: int = 1000,
    **source,
) -> DataFrame:
    """Match ride starts with fares within ``tolerance``; the sink is partitioned by status,
    so matched pairs, unmatched rides and unmatched fares are separate outputs."""
    # Repeats are looked for among the starts alone, so that no state is kept for ride ends.
    starts = R.drop_repeats(R.withhold_rides(_rides(spark, rides_src, max_delay, **source), modulus), ["ride_id"])
    fares = R.drop_repeats(_fares(spark, fares_src, max_delay, **source), ["ride_id"])
    return _run(R.reconcile(starts, fares, tolerance), out_dir, partition_by=["status"])


def taxi_shortages(spark: SparkSession, rides_src: str, out_dir: str, max_delay: str, **source) -> DataFrame:
    """Every quarter of an hour, the parts of the city where most more rides began than ended in the last hour."""
    rides = R.drop_repeats(_rides(spark, rides_src, max_delay, **source), ["ride_id", "is_start"])
    return _run(R.shortages(rides), out_dir)


def stream_tag_counts(spark: SparkSession, lines_src: str, out_dir: str, **source) -> DataFrame:
    """Tag counts per year kept current as dump lines arrive.

    A post Id is counted once even when a repeat arrives in a later batch (the seen
    ids live in the stream's state).  After each batch the full count table is
    written as ``counts/batch=<id>``; a replayed batch rewrites its own folder.
    """
    lines = read_event_stream(spark, lines_src, POST_LINES, **source)
    posts = (
        P.post_elements(lines, ["Id", "CreationDate", "Tags"])
        .select(
            F.col("x._Id").cast("bigint").alias("post_id"),
            F.col("x._CreationDate").alias("creation_date"),
            F.col("x._Tags").alias("tags"),
        )
        .dropDuplicates(["post_id"])
        .where(F.col("creation_date").isNotNull() & F.col("tags").isNotNull())
    )
    counts = T.tag_counts(T.post_tags(posts))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")

    run_for_each_batch(counts, publish, f"{out_dir}/checkpoint", output_mode="complete")
    return latest_counts(spark, out_dir)


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count table of the newest published batch."""
    all_batches = spark.read.parquet(f"{out_dir}/counts")
    newest = all_batches.agg(F.max("batch")).first()[0]
    return all_batches.where(F.col("batch") == newest).drop("batch")
