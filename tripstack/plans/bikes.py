"""Jobs over the bike-share tables ``bike_trips`` and ``bike_stations``.

Trip rows that share a trip_id are copies of one trip; every job that counts or sums
trips first keeps one row per trip_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions.timecols import whole_minutes
from tripstack.operators import network, stations as S, trips as T
from tripstack.operators.quality import KeyedParquetTable, check_trips
from tripstack.session import work_path
from tripstack.sources.csv_files import read_stations_csv, read_trips_csv
from tripstack.sources.reports import write_report_parquet
from tripstack.tables import read_table


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def _unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.dedupe_trips(_trips(spark, data_dir))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_stations")


def trips_with_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the station it started from (trips from unknown terminals left out)."""
    return T.join_station(_unique_trips(spark, data_dir), _stations(spark, data_dir), "start")


def trips_with_end_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the station it ended at (trips to unknown terminals left out)."""
    return T.join_station(_unique_trips(spark, data_dir), _stations(spark, data_dir), "end")


def avg_duration_by_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-second mean recorded duration per start station name."""
    return T.avg_duration_by_station(_unique_trips(spark, data_dir))


def station_trip_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start station's trips, numbered in start-time order."""
    return T.station_timeline(_unique_trips(spark, data_dir))


def first_trip_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest trip from each start station name."""
    return T.first_trip_by_station(_unique_trips(spark, data_dir))


def bike_total_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total recorded riding seconds per bike."""
    return T.bike_usage(_unique_trips(spark, data_dir))


def bike_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct bikes (copies of a trip cannot change it, so no dedupe)."""
    return T.bike_count(_trips(spark, data_dir))


def approx_bike_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct bikes (about 1% standard error)."""
    return T.approx_bike_count(_trips(spark, data_dir))


def trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole wall-clock minutes of every trip."""
    return T.trip_minutes(_unique_trips(spark, data_dir))


def long_trips(spark: SparkSession, data_dir: str, minutes: int = 180) -> DataFrame:
    """Trips of more than ``minutes`` whole minutes."""
    return T.long_trips(_unique_trips(spark, data_dir), minutes)


def long_trips_per_bike(spark: SparkSession, data_dir: str, minutes: int = 180) -> DataFrame:
    """Per bike: number of long trips and longest trip in minutes."""
    return T.long_trips_per_bike(_unique_trips(spark, data_dir), minutes)


def top_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bike with the largest total recorded duration."""
    return T.top_bike(_unique_trips(spark, data_dir))


def top_bike_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest bike id and its total duration, the original report's top bike."""
    return T.top_bike(_unique_trips(spark, data_dir), legacy=True)


def top_bike_route(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """The first ``limit`` trips of the top bike in time order."""
    return T.top_bike_route(_unique_trips(spark, data_dir), limit)


def station_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar and great-circle distance of every ordered station pair."""
    return S.station_distances(_stations(spark, data_dir))


def farthest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two stations farthest apart, in great-circle km."""
    return S.farthest_stations(_stations(spark, data_dir))


def farthest_stations_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original report's station distance answer."""
    return S.farthest_stations_legacy(_stations(spark, data_dir))


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per terminal."""
    return T.station_flow_balance(_unique_trips(spark, data_dir))


def popular_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most travelled (start, end) terminal pairs."""
    return T.popular_routes(_unique_trips(spark, data_dir), k)


def trip_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between each trip's start and end stations."""
    return T.trip_distance(_unique_trips(spark, data_dir), _stations(spark, data_dir))


def bike_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike: summed station-to-station km and trips of unknown distance."""
    return T.bike_distance(_unique_trips(spark, data_dir), _stations(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive trips of a bike that do not chain station to station."""
    return T.bike_relocations(_unique_trips(spark, data_dir))


def station_top_destinations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each start terminal's ``k`` most frequent destinations."""
    return T.top_destinations(_unique_trips(spark, data_dir), k)


def station_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips leaving each terminal per calendar day."""
    return T.daily_departures(_unique_trips(spark, data_dir))


def monthly_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month and rider type with the change from the month before."""
    return T.monthly_trend(_unique_trips(spark, data_dir))


def customer_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Customer riders among trips leaving each terminal."""
    return T.customer_share(_unique_trips(spark, data_dir))


def trips_by_home_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per five-digit home ZIP code, malformed codes pooled under null."""
    return T.trips_by_zip(_unique_trips(spark, data_dir))


def duration_quantiles_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per start terminal."""
    return T.duration_quantiles(_unique_trips(spark, data_dir))


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of terminals over trip flows (damping 0.85)."""
    return network.pagerank(spark, network.trip_edges(_unique_trips(spark, data_dir)))


def validate_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each trip once; write valid trips to ``clean/`` and the rest to ``quarantine/``.

    Returns trip_id, bike_id, copies and problem for every distinct trip.
    """
    out_dir = out_dir or work_path(spark, "validate_trips")
    checked = check_trips(_trips(spark, data_dir), _stations(spark, data_dir)).checkpoint()
    write_report_parquet(checked.where(F.col("problem").isNull()).drop("problem", "copies"), f"{out_dir}/clean")
    write_report_parquet(checked.where(F.col("problem").isNotNull()), f"{out_dir}/quarantine")
    return checked.select("trip_id", "bike_id", "copies", "problem")


def upsert_trips(spark: SparkSession, target: str, batches: list[DataFrame]) -> DataFrame:
    """Merge trip batches in order into the keyed trips table at ``target``; returns the table."""
    table = KeyedParquetTable(spark, target, "trip_id")
    for batch in batches:
        table.merge(batch)
    return table.read()


def bike_share_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bike-share report in one row: top bike and its seconds, the farthest station pair
    and its km, the bike count and the long-trip count.

    Side outputs below ``out_dir``: ``route/`` (the top bike's first five trips) and
    ``long_trips/`` (trip_id, bike_id, minutes).
    """
    return _answers(_trips(spark, data_dir), _stations(spark, data_dir), out_dir)


def bike_share_answers_from_files(
    spark: SparkSession, trips_path: str | list[str], stations_path: str | list[str], out_dir: str | None = None
) -> DataFrame:
    """``bike_share_answers`` over the original trip and station CSV files.

    Both are parsed whole and once, so that a bad number or date in any column fails the report.
    """
    return _answers(read_trips_csv(spark, trips_path).checkpoint(), read_stations_csv(spark, stations_path).checkpoint(), out_dir)


def _answers(trips: DataFrame, stations: DataFrame, out_dir: str | None) -> DataFrame:
    """One total per bike answers all but the station question; only it needs every trip deduplicated."""
    spark = trips.sparkSession
    out_dir = out_dir or work_path(spark, "bike_share_answers")
    unique = T.dedupe_trips(trips.select("trip_id", "bike_id", "duration", "start_date", "end_date"))
    is_long = whole_minutes("start_date", "end_date") > 180
    bikes = unique.groupBy("bike_id").agg(F.sum("duration").alias("total"), F.count_if(is_long).alias("long")).checkpoint()
    top = bikes.orderBy(F.desc("total"), "bike_id").first()
    counts = bikes.agg(F.count("bike_id").alias("bikes"), F.coalesce(F.sum("long"), F.lit(0)).alias("long")).first()
    far = S.farthest_stations(stations).first()
    route = T.dedupe_trips(trips.where(F.col("bike_id") == (top["bike_id"] if top else None)))
    write_report_parquet(T.top_bike_route(route, 5), f"{out_dir}/route")
    write_report_parquet(T.long_trips(trips).distinct(), f"{out_dir}/long_trips")
    row = (*(top[:2] if top else (None, None)), *(far or (None, None, None)), counts["bikes"], counts["long"])
    return spark.createDataFrame([row], ANSWERS_SCHEMA)


ANSWERS_SCHEMA = (
    "top_bike_id bigint, top_bike_seconds bigint, far_id_a bigint, far_id_b bigint, "
    "far_km double, bike_count bigint, long_trip_count bigint"
)


def trip_duration_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict recorded trip durations; trips whose id is a multiple of 10 are held out.

    Saves the fitted route-median tables to ``model/`` and the test median absolute
    error, next to that of always predicting the training median, to ``metrics/``.
    Returns trip_id, predicted_seconds for the test trips.
    """
    from tripstack.operators.models import RouteMedianModel, median_absolute_error

    out_dir = out_dir or work_path(spark, "trip_duration_model")
    trips = _unique_trips(spark, data_dir).select(
        "trip_id", "start_terminal", "end_terminal", "start_date", "subscription_type", "duration"
    )
    test_rows = F.col("trip_id") % 10 == 0
    train, test = trips.where(~test_rows), trips.where(test_rows)
    model = RouteMedianModel.fit(train)
    model.save(f"{out_dir}/model")
    pred = model.transform(test).select("trip_id", "duration", "predicted_seconds").checkpoint()
    median = train.agg(F.percentile_approx("duration", 0.5, 10000)).first()[0]
    mae = median_absolute_error(pred, "duration", "predicted_seconds")
    base = median_absolute_error(pred.withColumn("b", F.lit(float(median))), "duration", "b")
    write_report_parquet(
        spark.createDataFrame([(float(mae), float(base))], "test_median_ae double, median_baseline_ae double"),
        f"{out_dir}/metrics",
    )
    return pred.select("trip_id", "predicted_seconds")


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start terminal by ISO weekday and hour, with each cell's share of
    the terminal's departures."""
    return T.hourly_profile(_unique_trips(spark, data_dir).select("start_terminal", "start_date"))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bikes and free docks each station needs at midnight to get through the day's trips."""
    return T.rebalancing_plan(_unique_trips(spark, data_dir), _stations(spark, data_dir))


def overnight_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that trucks must bring to or take from each station overnight, given where trips left them."""
    return T.overnight_moves(_unique_trips(spark, data_dir), _stations(spark, data_dir))


def station_demand_forecast(
    spark: SparkSession, data_dir: str, month: str = "2015-08-01", out_dir: str | None = None
) -> DataFrame:
    """Trips expected to leave each station on every day of the month that begins on ``month``.

    Learns from the trips started before.  Saves the model to ``model/`` and, once the month's own trips are
    in the table, the root mean squared errors of the forecast and of each station's daily mean to ``metrics/``.
    """
    out_dir = out_dir or work_path(spark, "station_demand_forecast")
    return _forecast(_unique_trips(spark, data_dir).select("trip_id", "start_terminal", "start_date"), month, out_dir)


def _forecast(trips: DataFrame, month: str, out_dir: str) -> DataFrame:
    from tripstack.operators.models import WeeklyDemandModel

    spark, first = trips.sparkSession, F.to_timestamp_ntz(F.lit(month))
    next_month = F.add_months(F.lit(month).cast("date"), 1)
    model = WeeklyDemandModel.fit(trips.where(F.col("start_date") < first), month)
    model.save(f"{out_dir}/model")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(month).cast("date"), F.date_sub(next_month, 1))).alias("day"))
    forecast = model.transform(days).checkpoint()
    demand = trips.where((F.col("start_date") >= first) & (F.col("start_date") < next_month)).groupBy(
        F.col("start_terminal").alias("terminal"), F.to_date("start_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("trips"))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.coalesce("trips", F.lit(0)) - F.col(guess), 2)))
    metrics = forecast.join(demand, ["terminal", "day"], "left").agg(error("predicted_trips").alias("rmse"), error("mean_trips").alias("mean_rmse"))
    write_report_parquet(metrics, f"{out_dir}/metrics")
    return forecast.select("terminal", "day", "predicted_trips")
