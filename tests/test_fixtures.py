"""Hand-built cases with known answers for trips, stations, languages and posts."""

import random

import pytest
from pyspark.sql import functions as F

from tests.fixtures import STATION_CSV, TRIP_CSV, post_lines_df, write_text
from tripstack.operators import stations as S
from tripstack.operators import trips as TR
from tripstack.sources import posts as P
from tripstack.sources.csv_files import read_stations_csv, read_trips_csv


@pytest.fixture()
def trips(spark, scratch):
    return read_trips_csv(spark, write_text(f"{scratch}/trips.csv", TRIP_CSV))


@pytest.fixture()
def stations(spark, scratch):
    return read_stations_csv(spark, write_text(f"{scratch}/stations.csv", STATION_CSV))


def pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_average_duration_truncates(trips):
    got = pairs(TR.avg_duration_by_station(trips), "start_station", "avg_duration")
    assert got == [("Harbour", 71), ("Mill Lane", 3383), ("Observatory", 10000)]


def test_first_trip_by_station(trips):
    got = pairs(TR.first_trip_by_station(trips), "start_station", "trip_id")
    assert got == [("Harbour", 42), ("Mill Lane", 46), ("Observatory", 43)]


def test_bike_usage_and_top_bike(trips):
    assert pairs(TR.bike_usage(trips), "bike_id", "total_duration") == [(7, 20365), (31, 10000)]
    assert TR.bike_count(trips).first()["bikes"] == 2
    assert TR.top_bike(trips).first()["bike_id"] == 7
    assert TR.top_bike(trips, legacy=True).first()["bike_id"] == 31


def test_top_bike_route(trips):
    assert [r["trip_id"] for r in TR.top_bike_route(trips).orderBy("seq").collect()] == [46, 42, 41, 43, 44]
    assert [r["trip_id"] for r in TR.top_bike_route(trips, legacy=True).orderBy("seq").collect()] == [47, 48]


def test_minutes_come_from_dates(trips):
    got = pairs(TR.trip_minutes(trips), "trip_id", "minutes")
    assert got == [(41, 1), (42, 2), (43, 181), (44, 2), (45, 1), (46, 2), (47, 180), (48, 0)]
    assert [r["trip_id"] for r in TR.long_trips(trips).collect()] == [43]


def test_station_joins(trips, stations):
    assert TR.join_station(trips, stations, "start").count() == 8
    assert pairs(TR.join_station(trips, stations, "end"), "trip_id") == [(41,), (43,), (44,), (45,), (46,), (47,)]
    assert S.station_pairs(stations).count() == 9


def test_farthest_pair_both_modes(stations):
    far = S.farthest_stations(stations).first()
    assert (far["id_a"], far["id_b"]) == (4, 5)
    assert far["distance_km"] == pytest.approx(297.864, abs=1e-3)
    legacy = S.farthest_stations_legacy(stations).first()
    assert (legacy["id_a"], legacy["id_b"]) == (3, 4)
    assert legacy["distance"] == pytest.approx(276.374, abs=1e-3)


PLACES = {
    "city": lambda r: (47 + r.random() / 5, 8 + r.random() / 3),
    "globe": lambda r: (r.uniform(-90, 90), r.uniform(-180, 180)),
    "grid with ties": lambda r: (r.randrange(4), r.randrange(4)),
    "street": lambda r: (5.0, r.random()),
    "one place": lambda r: (1.0, 2.0),
}


def test_no_farthest_pair_of_one_station(spark):
    assert S.farthest_stations(spark.createDataFrame([(1, 2.0, 3.0)], "station_id long, lat double, lon double")).count() == 0


def test_station_reader_adds_notes(stations):
    assert stations.columns[-1] == "notes"
    assert stations.where(F.col("notes").isNotNull()).count() == 0


def test_repeated_header_is_dropped(spark, scratch):
    lines = TRIP_CSV.splitlines()
    text = "\n".join(lines[:3] + [lines[0]] + lines[3:]) + "\n"
    assert read_trips_csv(spark, write_text(f"{scratch}/t.csv", text)).count() == 8


def test_bad_number_fails(spark, scratch):
    text = TRIP_CSV.replace("41,50,", "41,abc,")
    with pytest.raises(Exception):
        read_trips_csv(spark, write_text(f"{scratch}/bad.csv", text)).collect()


def test_bad_station_number_fails(spark, scratch):
    text = STATION_CSV.replace("3,Harbour,70.0,", "3,Harbour,north,")
    with pytest.raises(Exception):
        read_stations_csv(spark, write_text(f"{scratch}/bad.csv", text)).collect()


def test_bad_date_fails(spark, scratch):
    text = TRIP_CSV.replace("6/2/2014 6:10", "31.8.2014")
    with pytest.raises(Exception):
        read_trips_csv(spark, write_text(f"{scratch}/bad.csv", text)).collect()


def test_post_parsing(spark):
    lines = post_lines_df(spark)
    posts = P.parse_posts(lines)
    assert sorted(r["post_id"] for r in posts.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert posts.where("post_id = 1").first()["tags"] == "<Java><spring>"
    broken = P.broken_lines(lines).collect()
    assert [r["line_no"] for r in broken] == [9]


@pytest.mark.parametrize("title", ["a&#x1F;b", "a&#0;b", "a&#xD800;b", "a&#65535;b", "a&#1114112;b", "a&#x110000;b", "a\x0bb"])
def test_forbidden_characters_cost_no_post(spark, title):
    row = f'<row Id="9" PostTypeId="1" CreationDate="2012-01-01T00:00:00.000" Title="{title}" Tags="&lt;go&gt;" />'
    other = row.replace('Id="9"', 'Id="10"').replace(title, "&#233;&#x1F600;&#31532;&#10;&#x10FFFF;&#55295;")
    lines = spark.createDataFrame([(0, "f", 0, row), (1, "f", 1, other)], "line_id bigint, file_name string, line_no bigint, line string")
    found = {r.post_id: r for r in P.parse_posts(lines).collect()}
    assert found[9].title == "a\ufffdb" and found[9].tags == "<go>"
    assert found[10].title == "\u00e9\U0001f600\u7b2c\n\U0010ffff\ud7ff"
    assert {r.post_id for r in P.dated_tagged_posts(lines).collect()} == {9, 10}
