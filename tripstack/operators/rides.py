"""Taxi ride and fare operators.  Each accepts a batch or a streaming DataFrame.

On streams, ``event_time`` carries a watermark ``max_delay`` behind the newest event
seen: windows, joins and deduplication state are released once the watermark passes
them, so later rows can't be counted any more and make the job fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions.geo import CITY_BOX, Box
from tripstack.functions.money import cents
from tripstack.functions.timecols import epoch_millis
from tripstack.streaming.pairing import pair_once


def with_event_time(events: DataFrame, delay: str, column: str = "event_time") -> DataFrame:
    """Declare ``column`` as event time with ``delay`` of tolerated disorder (no-op on batch input)."""
    return events.withWatermark(column, delay) if events.isStreaming else events


def drop_repeats(events: DataFrame, keys: list[str]) -> DataFrame:
    """Drop exact repeats of an event, keyed by ``keys`` plus its event time.

    With event time in the key, stream state for a key is released once the
    watermark, if the stream has one, passes it.
    """
    return events.dropDuplicates([*keys, "event_time"])


def cleanse_rides(rides: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Ride events whose start and end both lie inside ``box`` (bounds included)."""
    return rides.where(box.contains("start_lon", "start_lat") & box.contains("end_lon", "end_lat"))


def ride_starts(rides: DataFrame) -> DataFrame:
    """Start events only."""
    return rides.where(F.col("is_start"))


def withhold_rides(rides: DataFrame, modulus: int = 1000) -> DataFrame:
    """Start events of rides whose id is not a multiple of ``modulus``."""
    return ride_starts(rides).where(F.col("ride_id") % modulus != 0)


def hourly_tip_sums(fares: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per tumbling event-time window and driver: the tip sum in cents-exact decimal.

    Output keeps the ``window`` struct for chaining; null tips add nothing and a
    window whose tips are all null sums to 0.00.
    """
    return fares.groupBy(F.window("event_time", size).alias("window"), "driver_id").agg(
        F.coalesce(F.sum(cents("tip")), F.lit(0).cast("decimal(22,2)")).alias("tips")
    )


def hourly_tips(fares: DataFrame, size: str = "1 hour") -> DataFrame:
    """window_end_ms, driver_id, tips: tip sums per driver per window."""
    return hourly_tip_sums(fares, size).select(
        epoch_millis(F.col("window.end")).alias("window_end_ms"), "driver_id", "tips"
    )


def hourly_top_tipper(fares: DataFrame, size: str = "1 hour") -> DataFrame:
    """For each window, the driver with the largest tip sum (ties to the smallest id).

    A second aggregation over the first one's windows; on a stream each window is
    emitted once, when the watermark closes it.
    """
    sums = hourly_tip_sums(fares, size)
    best = sums.groupBy(F.window(F.col("window"), size).alias("hour")).agg(
        F.max_by(F.struct("driver_id", "tips"), F.struct(F.col("tips"), -F.col("driver_id"))).alias("top")
    )
    return best.select(
        epoch_millis(F.col("hour.end")).alias("window_end_ms"),
        F.col("top.driver_id").alias("driver_id"),
        F.col("top.tips").alias("tips"),
    )


def rides_per_hour(rides: DataFrame, box: Box = CITY_BOX, size: str = "1 hour") -> DataFrame:
    """Start events inside ``box`` per event-time window: window_start, rides."""
    starts = ride_starts(rides).where(box.contains("start_lon", "start_lat"))
    return starts.groupBy(F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("rides")).select(
        F.col("w.start").alias("window_start"), "rides"
    )


def drivers_per_hour(fares: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers paid per event-time window: window_start, drivers."""
    return fares.groupBy(F.window("event_time", size).alias("w")).agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers")
    ).select(F.col("w.start").alias("window_start"), "drivers")


def _with_partner(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both sides' columns for each ride_id; a stream forgets the rows it has paired."""
    return pair_once(left, right, "ride_id") if left.isStreaming else left.join(right, "ride_id")


def ride_durations(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Rides with both events: ride_id, driver_id, start_event_time, end_event_time, seconds."""
    s = starts.select("ride_id", "driver_id", F.col("event_time").alias("start_event_time"))
    e = ends.select("ride_id", F.col("event_time").alias("end_event_time"))
    return _with_partner(s, e).select(
        "ride_id",
        "driver_id",
        "start_event_time",
        "end_event_time",
        (F.unix_micros("end_event_time") - F.unix_micros("start_event_time")).cast("double").alias("micros"),
    ).select("ride_id", "driver_id", "start_event_time", "end_event_time", (F.col("micros") / 1e6).alias("seconds"))


def driver_shifts(starts: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Runs of a driver's start events with no gap longer than ``gap``.

    A session window whose gap reaches one microsecond past ``gap``, so neighbours
    exactly ``gap`` apart stay in one shift.  Output: driver_id, shift_start,
    last_start, rides.
    """
    session = F.session_window("event_time", f"{gap} 1 microsecond")
    return starts.groupBy(session.alias("s"), "driver_id").agg(
        F.min("event_time").alias("shift_start"),
        F.max("event_time").alias("last_start"),
        F.count(F.lit(1)).alias("rides"),
    ).select("driver_id", "shift_start", "last_start", "rides")


def rides_with_fares(starts: DataFrame, fares: DataFrame) -> DataFrame:
    """Each ride start paired with the fare of the same ride, whatever their times."""
    r = starts.select(
        "ride_id", F.col("event_time").alias("ride_event_time"), "start_lon", "start_lat", "end_lon",
        "end_lat", "passenger_cnt", "taxi_id", "driver_id",
    )
    f = fares.select("ride_id", F.col("event_time").alias("fare_event_time"), "payment_type", "tip", "tolls", "total_fare")
    return _with_partner(r, f)


def reconcile(starts: DataFrame, fares: DataFrame, tolerance: str = "60 seconds") -> DataFrame:
    """Full outer match of ride starts and fares of the same ride within ``tolerance``.

    Output: ride_id, status ('matched', 'unmatched_ride', 'unmatched_fare') and the
    ``ride`` and ``fare`` structs holding each side's columns (null when absent).
    On streams, an unmatched record is released when the watermark passes its event
    time plus the tolerance.
    """
    r = starts.select(
        F.col("ride_id").alias("r_id"), F.col("event_time").alias("r_time"), F.struct(*starts.columns).alias("ride")
    )
    f = fares.select(
        F.col("ride_id").alias("f_id"), F.col("event_time").alias("f_time"), F.struct(*fares.columns).alias("fare")
    )
    cond = (
        (F.col("r_id") == F.col("f_id"))
        & (F.col("f_time") >= F.col("r_time") - F.expr(f"INTERVAL {tolerance}"))
        & (F.col("f_time") <= F.col("r_time") + F.expr(f"INTERVAL {tolerance}"))
    )
    j = r.join(f, cond, "full_outer")
    status = (
        F.when(F.col("ride").isNotNull() & F.col("fare").isNotNull(), F.lit("matched"))
        .when(F.col("ride").isNotNull(), F.lit("unmatched_ride"))
        .otherwise(F.lit("unmatched_fare"))
    )
    return j.select(F.coalesce("r_id", "f_id").alias("ride_id"), status.alias("status"), "ride", "fare")


def reconciled_summary(reconciled: DataFrame) -> DataFrame:
    """The flat reconciliation report of ``reconcile`` output."""
    return reconciled.select(
        "ride_id",
        "status",
        F.coalesce("ride.driver_id", "fare.driver_id").alias("driver_id"),
        F.col("ride.event_time").alias("ride_event_time"),
        F.col("ride.passenger_cnt").alias("passenger_cnt"),
        F.col("fare.event_time").alias("fare_event_time"),
        F.col("fare.tip").alias("tip"),
        F.col("fare.total_fare").alias("total_fare"),
    )


def unmatched_fares(reconciled: DataFrame) -> DataFrame:
    """Fares that expired without a ride, with all fare columns (``reconcile`` output)."""
    return reconciled.where(F.col("status") == "unmatched_fare").select("fare.*")


def unmatched_rides(reconciled: DataFrame) -> DataFrame:
    """Ride starts that expired without a fare, with all ride columns (``reconcile`` output)."""
    return reconciled.where(F.col("status") == "unmatched_ride").select("ride.*")


def unfinished_rides(rides: DataFrame) -> DataFrame:
    """Rides with a start event and no end event: ride_id, event_time, taxi_id, driver_id."""
    starts = ride_starts(rides).dropDuplicates(["ride_id"])
    ends = rides.where(~F.col("is_start")).select("ride_id")
    return starts.join(ends, "ride_id", "left_anti").select("ride_id", "event_time", "taxi_id", "driver_id")


def daily_earnings(fares: DataFrame) -> DataFrame:
    """Per driver and UTC day: fares, total and tips (cents-exact)."""
    zero = F.lit(0).cast("decimal(22,2)")
    return fares.groupBy("driver_id", F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("fares"),
        F.coalesce(F.sum(cents("total_fare")), zero).alias("total"),
        F.coalesce(F.sum(cents("tip")), zero).alias("tips"),
    )


def payment_summary(fares: DataFrame) -> DataFrame:
    """Per normalised payment type: fares, total, tips and tip rate."""
    zero = F.lit(0).cast("decimal(22,2)")
    return (
        fares.groupBy(F.upper(F.trim("payment_type")).alias("payment"))
        .agg(
            F.count(F.lit(1)).alias("fares"),
            F.coalesce(F.sum(cents("total_fare")), zero).alias("total"),
            F.coalesce(F.sum(cents("tip")), zero).alias("tips"),
        )
        .withColumn(
            "tip_rate",
            F.when(F.col("total") != 0, F.col("tips").cast("double") / F.col("total").cast("double")),
        )
    )


def fare_lag(starts: DataFrame, fares: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Per driver, seconds from ride start to fare payment over rides having both.

    Output: driver_id (of the fare), fares, min_lag, median_lag, p90_lag, max_lag and
    over_tolerance (fares paid more than ``tolerance_seconds`` after the start).  The
    quantiles are the values at rank ceil(q * fares), from mergeable sketches with a
    relative rank error of 1/10000, so one busy driver is summarised by many tasks.
    """
    s = starts.select("ride_id", F.col("event_time").alias("start_time"))
    f = fares.select("ride_id", "driver_id", F.col("event_time").alias("paid_time"))
    lag = (F.unix_micros("paid_time") - F.unix_micros("start_time")).cast("double") / 1e6
    pairs = s.join(f, "ride_id").select("driver_id", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9], 10000)
    return pairs.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("fares"),
        F.min("lag").alias("min_lag"),
        q.alias("_q"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > tolerance_seconds).alias("over_tolerance"),
    ).select(
        "driver_id", "fares", "min_lag", F.col("_q")[0].alias("median_lag"), F.col("_q")[1].alias("p90_lag"),
        "max_lag", "over_tolerance",
    )


def trip_ledger(rides: DataFrame, fares: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """One row per ride id of either table, with its event times, fare and what is missing.

    ``state`` is the first that applies of no_ride, no_start, no_end, no_fare and complete.
    Copies of an event collapse in the aggregate by ride.  ``fares`` has one row per ride.
    """
    start, inside = F.col("is_start"), box.contains("start_lon", "start_lat") & box.contains("end_lon", "end_lat")
    events = rides.groupBy("ride_id").agg(
        F.min(F.when(start, F.col("event_time"))).alias("started_at"),
        F.min(F.when(~start, F.col("event_time"))).alias("ended_at"),
        F.coalesce(F.min(F.when(start, F.col("driver_id"))), F.min(F.when(~start, F.col("driver_id")))).alias("ride_driver"),
        F.coalesce(F.bool_or(F.when(start, inside)), F.bool_or(F.when(~start, inside))).alias("in_city"),
    )
    paid = fares.select(
        "ride_id", "driver_id", F.col("event_time").alias("paid_at"), "payment_type", "tip", "tolls", "total_fare"
    )
    state = (
        F.when(F.col("started_at").isNull() & F.col("ended_at").isNull(), "no_ride")
        .when(F.col("started_at").isNull(), "no_start")
        .when(F.col("ended_at").isNull(), "no_end")
        .when(F.col("paid_at").isNull(), "no_fare")
        .otherwise("complete")
    )
    return events.join(paid, "ride_id", "full_outer").select(
        "ride_id", F.coalesce("ride_driver", "driver_id").alias("driver_id"), "started_at", "ended_at", "paid_at",
        "in_city", "payment_type", "tip", "tolls", "total_fare", state.alias("state"),
    )


def utilization(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Per driver and UTC day with a ride under way: busy_seconds, total fares and total per busy hour.

    Rides are cut at midnight.  Overlapping rides count once: each adds only the time after the
    latest end among the rides that began before it.
    """
    start, at = F.col("is_start"), F.unix_micros("event_time")
    whole = rides.groupBy("ride_id").agg(
        F.min(F.when(start, F.col("driver_id"))).alias("driver_id"), F.min(F.when(start, at)).alias("began"), F.min(F.when(~start, at)).alias("ended")
    ).where("ended > began")
    midnight = F.col("day") * F.lit(86_400_000_000)
    days = F.sequence(F.floor(F.col("began") / 86_400_000_000), F.floor(F.col("ended") / 86_400_000_000))
    pieces = (
        whole.select("driver_id", "began", "ended", F.explode(days).alias("day"))
        .select("driver_id", "day", F.greatest("began", midnight).alias("began"), F.least("ended", midnight + 86_400_000_000).alias("ended"))
        .where("ended > began")
        .groupBy("driver_id", "day", "began")
        .agg(F.max("ended").alias("ended"))
    )
    earlier = Window.partitionBy("driver_id", "day").orderBy("began").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("ended") - F.greatest("began", F.max("ended").over(earlier)), F.lit(0))
    busy = (
        pieces.select("driver_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), added.alias("added"))
        .groupBy("driver_id", "day")
        .agg((F.sum("added") / 1e6).alias("busy_seconds"))
    )
    total = F.coalesce("total", F.lit(0).cast("decimal(22,2)"))
    return busy.join(daily_earnings(fares), ["driver_id", "day"], "left").select(
        "driver_id", "day", "busy_seconds", total.alias("total"), (total.cast("double") / (F.col("busy_seconds") / 3600)).alias("per_hour")
    )


def hourly_report(rides: DataFrame, fares: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Per UTC hour: rides starting in ``box``, fares, takings, tips and the best-tipped driver.

    Copies of an event count once.  Fares are summed by driver first, so that a busy hour
    reaches its last task as one row per driver.
    """
    hour = F.window("event_time", "1 hour")["start"].alias("hour_start")
    starts = cleanse_rides(ride_starts(rides), box).select("ride_id", hour).dropDuplicates(["ride_id"])
    started = starts.groupBy("hour_start").agg(F.count(F.lit(1)).alias("rides"))
    zero = F.lit(0).cast("decimal(22,2)")
    amounts = [F.coalesce(cents(c), F.lit(0).cast("decimal(12,2)")).alias(c) for c in ("total_fare", "tip")]
    by_driver = (
        fares.select("ride_id", "driver_id", hour, *amounts)
        .dropDuplicates(["ride_id"])
        .groupBy("hour_start", "driver_id")
        .agg(F.count(F.lit(1)).alias("fares"), F.sum("total_fare").alias("total"), F.sum("tip").alias("tips"))
    )
    paid = by_driver.groupBy("hour_start").agg(
        F.sum("fares").alias("fares"),
        F.sum("total").cast("decimal(22,2)").alias("total"),
        F.sum("tips").cast("decimal(22,2)").alias("tips"),
        F.min(F.struct((-F.col("tips")).alias("less"), "driver_id", F.col("tips").alias("tips"))).alias("top"),
    )
    return started.join(paid, "hour_start", "full_outer").select(
        "hour_start",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rides", "fares")],
        *[F.coalesce(c, zero).alias(c) for c in ("total", "tips")],
        F.col("top.driver_id").alias("top_driver_id"),
        F.col("top.tips").alias("top_tips"),
    )


def shortages(rides: DataFrame, box: Box = CITY_BOX, cells_per_degree: int = 50, k: int = 10) -> DataFrame:
    """For each hour that ends at a quarter of an hour, the ``k`` cells where most more rides began than ended.

    Output: window_end, rank, cell_x, cell_y, pickups, dropoffs.  Cells without such a surplus are left
    out.  The second aggregation holds a row for each cell of ``box`` at most; on a stream it gives each
    window once, when the watermark closes it.
    """
    start = F.col("is_start")
    lon, lat = (F.when(start, F.col(f"start_{c}")).otherwise(F.col(f"end_{c}")) for c in ("lon", "lat"))
    places = rides.select("event_time", "is_start", lon.alias("lon"), lat.alias("lat")).where(box.contains("lon", "lat"))
    cell = lambda c: F.floor(F.col(c) * cells_per_degree).cast("int")
    cells = places.groupBy(F.window("event_time", "1 hour", "15 minutes"), cell("lon").alias("cell_x"), cell("lat").alias("cell_y")).agg(
        F.count_if("is_start").alias("pickups"), F.count_if(~F.col("is_start")).alias("dropoffs")
    )
    entry = F.struct((F.col("dropoffs") - F.col("pickups")).alias("less"), "cell_x", "cell_y", "pickups", "dropoffs")
    surplus = F.when(F.col("pickups") > F.col("dropoffs"), entry)
    tops = cells.groupBy(F.window(F.col("window"), "15 minutes").alias("quarter")).agg(F.slice(F.sort_array(F.collect_list(surplus)), 1, k).alias("top"))
    return tops.select(F.col("quarter.end").alias("window_end"), F.posexplode("top").alias("pos", "cell")).select(
        "window_end", (F.col("pos") + 1).alias("rank"), "cell.cell_x", "cell.cell_y", "cell.pickups", "cell.dropoffs"
    )
