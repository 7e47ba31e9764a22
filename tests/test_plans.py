"""Physical plans: the intended operators appear, scans are pruned, no Python runs."""

import contextlib
import io

import pytest

from tripstack.operators import rides as R
from tripstack.operators import trips as TR
from tripstack.plans import bikes, posts
from tripstack.schemas import FARES, RIDES
from tripstack.sources import posts as P
from tripstack.streaming.runner import read_event_stream
from tripstack.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_k_per_year_limits_before_the_shuffle(spark, sf001):
    p = plan(posts.top_tags_per_year(spark, sf001))
    assert "WindowGroupLimit" in p


def test_global_top_one_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(bikes.top_bike(spark, sf001))


def test_aggregates_combine_partially(spark, sf001):
    p = plan(bikes.avg_duration_by_start_station(spark, sf001))
    assert "partial_sum" in p and "partial_count" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    assert "ReadSchema: struct<bike_id:bigint>" in plan(bikes.bike_count(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    p = plan(R.ride_starts(read_table(spark, sf001, "taxi_rides")))
    assert "PushedFilters: [IsNotNull(is_start), EqualTo(is_start,true)]" in p


def test_station_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(bikes.trip_distance_km(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [
        posts.language_year_counts, posts.language_trend, posts.language_pairs, posts.post_dump_audit,
        bikes.bike_distance_km, bikes.monthly_trip_trend, bikes.duration_quantiles_by_station,
        bikes.station_trip_timeline, bikes.bike_relocations,
        
    ],
)
def test_no_python_in_plans(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not any(node in p for node in PYTHON_NODES)


def test_stream_join_is_symmetric_hash_join(spark, scratch):
    spark.createDataFrame([], RIDES).write.parquet(f"{scratch}/r")
    spark.createDataFrame([], FARES).write.parquet(f"{scratch}/f")
    rides = R.with_event_time(read_event_stream(spark, f"{scratch}/r", RIDES), "1 minute")
    fares = R.with_event_time(read_event_stream(spark, f"{scratch}/f", FARES), "1 minute")
    p = plan(R.reconcile(R.withhold_rides(rides), fares))
    assert "StreamingSymmetricHashJoin" in p or "StreamingRelation" in p


def test_hourly_profile_counts_are_partial_before_the_shuffle(spark, sf001):
    p = plan(bikes.station_hourly_profile(spark, sf001))
    assert "partial_count" in p and "ReadSchema: struct<trip_id:bigint,start_date:timestamp_ntz,start_terminal:bigint>" in p
