"""Bike-share trip operators: station joins, per-station and per-bike statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions.geo import haversine
from tripstack.functions.timecols import whole_minutes
from tripstack.operators.joins import small_side
from tripstack.operators.ranking import sequence_within, with_previous

STATION_COLUMNS = ["name", "lat", "lon", "dock_count", "landmark"]


def first_rows(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order``; give a total order so the cut is deterministic.

    Planned as a per-task top-n merged in one small final step (TakeOrderedAndProject).
    """
    return df.orderBy(*order).limit(n)


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id.  Rows sharing a trip_id are copies, so any one may stay.

    A hash aggregate on trip_id: copies collapse map-side, and trip ids spread evenly.
    """
    return trips.dropDuplicates(["trip_id"])


def join_station(trips: DataFrame, stations: DataFrame, side: str = "start") -> DataFrame:
    """Inner join of trips with the station of their ``side`` ("start" or "end") terminal.

    Output: trip_id, bike_id, <side>_date, <side>_terminal and the station columns.
    The station table is a dimension; it is broadcast once its row count is checked.
    """
    terminal, date = f"{side}_terminal", f"{side}_date"
    st = small_side(stations.select(F.col("station_id").alias(terminal), *STATION_COLUMNS))
    joined = trips.select("trip_id", "bike_id", date, terminal).join(st, terminal, "inner")
    return joined.select("trip_id", "bike_id", date, terminal, *STATION_COLUMNS)


def avg_duration_by_station(trips: DataFrame) -> DataFrame:
    """Whole-second mean duration per start station name as written (nulls left out).

    The mean is the 64-bit sum divided by the count, truncated toward zero.
    """
    return (
        trips.where(F.col("start_station").isNotNull())
        .groupBy("start_station")
        .agg(F.expr("sum(duration) div count(1)").alias("avg_duration"))
    )


def station_timeline(trips: DataFrame) -> DataFrame:
    """Each start station's trips numbered from 1 in (start_date, trip_id) order.

    Numbered with ``ranking.sequence_within``, so a station holding a large share
    of all trips is spread over many tasks.
    """
    named = trips.where(F.col("start_station").isNotNull()).select(
        "start_station", "trip_id", "start_date", "end_station", "bike_id", "duration"
    )
    return sequence_within(named, "start_station", ["start_date", "trip_id"]).select(
        "start_station",
        "seq",
        "trip_id",
        "start_date",
        "end_station",
        "bike_id",
        "duration",
    )


def first_trip_by_station(trips: DataFrame) -> DataFrame:
    """The earliest trip (ties to the smallest trip_id) of each start station name.

    An arg-min aggregate: it combines partially before the shuffle, so one busy
    station costs one row per task, not all of its trips in one place.
    """
    row = F.struct("trip_id", "start_date", "end_station", "bike_id", "duration")
    return (
        trips.where(F.col("start_station").isNotNull())
        .groupBy("start_station")
        .agg(F.min_by(row, F.struct("start_date", "trip_id")).alias("t"))
        .select("start_station", "t.*")
    )


def bike_usage(trips: DataFrame) -> DataFrame:
    """Total recorded duration per bike: bike_id, total_duration."""
    return trips.groupBy("bike_id").agg(F.sum("duration").alias("total_duration"))


def bike_count(trips: DataFrame) -> DataFrame:
    """Exact number of distinct bikes."""
    return trips.agg(F.count_distinct("bike_id").alias("bikes"))


def approx_bike_count(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct bikes."""
    return trips.agg(F.approx_count_distinct("bike_id", rsd).alias("bikes"))


def top_bike(trips: DataFrame, legacy: bool = False) -> DataFrame:
    """The bike with the largest total duration, ties to the smallest id.

    ``legacy=True`` answers as the original report did: the highest bike id.
    """
    usage = bike_usage(trips)
    order = [F.desc("bike_id")] if legacy else [F.desc("total_duration"), F.asc("bike_id")]
    return usage.orderBy(*order).limit(1)


def top_bike_route(trips: DataFrame, limit: int | None = 5, legacy: bool = False) -> DataFrame:
    """The first ``limit`` trips of the top bike in (start_date, trip_id) order, numbered by ``seq``.

    ``limit=None`` gives the whole route.  ``legacy=True`` answers as the original
    report did: the highest bike id, newest trips first.
    """
    bike = top_bike(trips, legacy).select("bike_id")
    # A one-row result: broadcasting it is bounded by the limit above.
    route = trips.join(F.broadcast(bike), "bike_id", "left_semi")
    cols = [
        "trip_id", "bike_id", "start_date", "start_station", "start_terminal",
        "end_date", "end_station", "end_terminal", "duration",
    ]
    order = [F.desc("start_date"), F.desc("trip_id")] if legacy else [F.asc("start_date"), F.asc("trip_id")]
    if limit is not None:
        route = first_rows(route, limit, order)
    w = Window.partitionBy("bike_id").orderBy(*order)
    return route.select(F.row_number().over(w).cast("int").alias("seq"), *cols)


def trip_minutes(trips: DataFrame) -> DataFrame:
    """trip_id, bike_id and the whole minutes between the trip's dates."""
    return trips.select("trip_id", "bike_id", whole_minutes("start_date", "end_date").alias("minutes"))


def long_trips(trips: DataFrame, minutes: int = 180) -> DataFrame:
    """Trips lasting strictly more than ``minutes`` whole minutes by their dates."""
    return trip_minutes(trips).where(F.col("minutes") > minutes)


def long_trips_per_bike(trips: DataFrame, minutes: int = 180) -> DataFrame:
    """Per bike with a long trip: how many long trips, and its longest trip in minutes."""
    m = whole_minutes("start_date", "end_date")
    return (
        trips.groupBy("bike_id")
        .agg(F.count_if(m > minutes).alias("long_trips"), F.max(m).alias("max_minutes"))
        .where(F.col("long_trips") > 0)
    )


def station_coordinates(stations: DataFrame, prefix: str) -> DataFrame:
    return stations.select(
        F.col("station_id").alias(f"{prefix}_terminal"),
        F.col("lat").alias(f"{prefix}_lat"),
        F.col("lon").alias(f"{prefix}_lon"),
    )


def trip_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """trip_id, bike_id and the great-circle km between the trip's start and end stations.

    Null when a terminal is not a station or lacks coordinates.
    """
    s = small_side(station_coordinates(stations, "start"))
    e = small_side(station_coordinates(stations, "end"))
    joined = (
        trips.select("trip_id", "bike_id", "start_terminal", "end_terminal")
        .join(s, "start_terminal", "left")
        .join(e, "end_terminal", "left")
    )
    return joined.select(
        "trip_id", "bike_id", haversine("start_lat", "start_lon", "end_lat", "end_lon").alias("distance_km")
    )


def bike_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per bike: the summed known trip distance in km and the number of trips of unknown distance."""
    return (
        trip_distance(trips, stations)
        .groupBy("bike_id")
        .agg(
            F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
            F.count_if(F.col("distance_km").isNull()).alias("unknown_trips"),
        )
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where it started somewhere other than where it last ended.

    The previous trip comes from ``ranking.with_previous``, so a bike with a huge
    number of trips is still split over many tasks.
    """
    cols = trips.select("bike_id", "trip_id", "start_date", "start_terminal", "end_terminal", "end_date")
    prev = with_previous(cols, "bike_id", ["start_date", "trip_id"], ["trip_id", "end_terminal", "end_date"]).select(
        "bike_id",
        "prev_trip_id",
        F.col("trip_id").alias("next_trip_id"),
        F.col("prev_end_terminal").alias("from_terminal"),
        F.col("start_terminal").alias("to_terminal"),
        F.col("prev_end_date").alias("prev_end"),
        "start_date",
    )
    return prev.where(
        F.col("prev_trip_id").isNotNull() & (F.col("from_terminal") != F.col("to_terminal"))
    ).select(
        "bike_id", "prev_trip_id", "next_trip_id", "from_terminal", "to_terminal",
        whole_minutes("prev_end", "start_date").alias("gap_minutes"),
    )


def station_flow_balance(trips: DataFrame) -> DataFrame:
    """Per terminal: departures, arrivals and net inflow (arrivals - departures)."""
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_terminal").alias("terminal"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("end_terminal").alias("terminal"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.groupBy("terminal")
        .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def route_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("start_terminal", "end_terminal").agg(F.count(F.lit(1)).alias("trips"))


def popular_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with most trips, ties by (start_terminal, end_terminal)."""
    top = route_counts(trips).orderBy(F.desc("trips"), "start_terminal", "end_terminal").limit(k)
    w = Window.orderBy(F.desc("trips"), "start_terminal", "end_terminal")
    # At most k rows reach this single-partition window.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "start_terminal", "end_terminal", "trips")


def top_destinations(trips: DataFrame, k: int = 3) -> DataFrame:
    """Each start terminal's ``k`` most frequent end terminals, ties to the smaller end terminal."""
    w = Window.partitionBy("start_terminal").orderBy(F.desc("trips"), "end_terminal")
    return (
        route_counts(trips)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("start_terminal", "rank", "end_terminal", "trips")
    )


def daily_departures(trips: DataFrame) -> DataFrame:
    """Trips per (start_terminal, calendar day of start_date)."""
    return trips.groupBy("start_terminal", F.to_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def monthly_trend(trips: DataFrame) -> DataFrame:
    """Trips per (month, subscription_type) and the change from the calendar month before."""
    counts = (
        trips.where(F.col("subscription_type").isNotNull())
        .groupBy(F.trunc(F.to_date("start_date"), "month").alias("month"), "subscription_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    prev = counts.select(
        F.add_months("month", 1).alias("month"), "subscription_type", F.col("trips").alias("prev_trips")
    )
    return counts.join(prev, ["month", "subscription_type"], "left").select(
        "month", "subscription_type", "trips", (F.col("trips") - F.col("prev_trips")).alias("change")
    )


def customer_share(trips: DataFrame) -> DataFrame:
    """Per start terminal: trips, Customer trips and their share."""
    return (
        trips.groupBy("start_terminal")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("subscription_type") == "Customer").alias("customer_trips"),
        )
        .withColumn("customer_share", F.col("customer_trips") / F.col("trips"))
    )


def home_zip(zip_code) -> "F.Column":
    """The trimmed code when it is exactly five ASCII digits, else null."""
    z = F.trim(F.col(zip_code))
    return F.when(z.rlike("^[0-9]{5}$"), z)


def trips_by_zip(trips: DataFrame) -> DataFrame:
    """Trips per home ZIP code; malformed and missing codes pool under null."""
    return trips.groupBy(home_zip("zip_code").alias("zip")).agg(F.count(F.lit(1)).alias("trips"))


def duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start terminal: exact trip count and approximate median and 90th percentile duration.

    percentile_approx keeps a mergeable sketch per group, so partial results combine
    before the shuffle; rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (
        trips.groupBy("start_terminal")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("start_terminal", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Departures per start terminal, ISO weekday (1 = Monday) and hour of day, with each
    cell's share of the terminal's departures: the demand profile for rebalancing bikes.

    The counts are partial aggregates before the shuffle, so a busy terminal adds at
    most 168 rows per task; the share runs over a terminal's 168 cells at most.
    """
    cells = trips.groupBy(
        "start_terminal",
        (F.weekday("start_date") + 1).alias("weekday"),
        F.hour("start_date").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("start_terminal"))
    return cells.select("start_terminal", "weekday", "hour", "trips", (F.col("trips") / total).alias("share"))


def rebalancing_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per terminal and day, the bikes and free docks needed at midnight to serve the day's trips.

    Moves at the same time apply together.  They are summed per terminal and time before
    the running balance, so a window holds one row per moment of one terminal's day.
    """
    moves = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_terminal").alias("terminal"), F.col("start_date").alias("at"), F.lit(-1).alias("bikes")),
                F.struct(F.col("end_terminal").alias("terminal"), F.col("end_date").alias("at"), F.lit(1).alias("bikes")),
            )
        ).alias("m")
    ).select("m.*")
    steps = moves.groupBy("terminal", "at").agg(F.sum("bikes").alias("bikes")).withColumn("day", F.to_date("at"))
    balance = F.sum("bikes").over(Window.partitionBy("terminal", "day").orderBy("at"))
    zero = F.lit(0).cast("bigint")
    days = steps.withColumn("balance", balance).groupBy("terminal", "day").agg(
        F.greatest(-F.min("balance"), zero).alias("bikes_needed"),
        F.greatest(F.max("balance"), zero).alias("docks_needed"),
        F.sum("bikes").alias("net"),
    )
    docks = small_side(stations.select(F.col("station_id").alias("terminal"), "dock_count"))
    return days.join(docks, "terminal").select(
        "terminal", "day", "bikes_needed", "docks_needed", "net",
        (F.col("bikes_needed") + F.col("docks_needed") <= F.col("dock_count")).alias("fits"),
    )


def _standing_changes(trips: DataFrame) -> DataFrame:
    """Per terminal and day, how the number of bikes standing there at midnight changes from the day before.

    A bike stands where its latest trip ended, from the first midnight after that trip until it
    starts the next one.  Only the two ends of each stay become rows, however long it lasts.
    """
    columns = ["start_date", "end_date", "end_terminal"]
    stays = with_previous(trips.select("bike_id", "trip_id", *columns), "bike_id", ["start_date", "trip_id"], columns)
    last = trips.groupBy("bike_id").agg(F.max_by(F.struct(*columns), F.struct("start_date", "trip_id")).alias("t")).select("t.*")
    first_day = lambda start, end: F.date_add(F.to_date(F.greatest(start, end)), 1)
    ended = stays.where(F.col("prev_end_terminal").isNotNull()).select(
        F.col("prev_end_terminal").alias("terminal"),
        first_day("prev_start_date", "prev_end_date").alias("since"),
        F.date_add(F.to_date("start_date"), 1).alias("until"),
    ).where("since < until")
    changes = ended.select("terminal", F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("bikes")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("bikes")))).alias("c"))
    open_stays = last.select(F.col("end_terminal").alias("terminal"), first_day("start_date", "end_date").alias("day"), F.lit(1).alias("bikes"))
    return changes.select("terminal", "c.*").union(open_stays).groupBy("terminal", "day").agg(F.sum("bikes").alias("bikes"))


def overnight_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per terminal and day of ``rebalancing_plan``: bikes standing there at midnight, and how many trucks
    must bring or take away for the day's trips.  ``take`` is null where the dock count is."""
    plan = rebalancing_plan(trips, stations).select("terminal", "day", "bikes_needed", "docks_needed")
    both = plan.join(_standing_changes(trips), ["terminal", "day"], "full_outer")
    # A row for each day of a terminal at most, so its window stays small.
    so_far = Window.partitionBy("terminal").orderBy("day")
    days = both.withColumn("standing", F.coalesce(F.sum("bikes").over(so_far), F.lit(0))).where(F.col("bikes_needed").isNotNull())
    docks = small_side(stations.select(F.col("station_id").alias("terminal"), "dock_count"))
    zero = F.lit(0).cast("bigint")
    too_many = F.greatest(F.col("standing") + F.col("docks_needed") - F.col("dock_count"), zero)
    return days.join(docks, "terminal").select(
        "terminal", "day", "standing",
        F.greatest(F.col("bikes_needed") - F.col("standing"), zero).alias("bring"),
        F.when(F.col("dock_count").isNotNull(), too_many).alias("take"),
    )
