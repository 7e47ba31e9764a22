"""Small hand-built inputs.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tripstack.schemas import FARES, RIDES

# Bike 7 has six trips, listed out of order, and the most time; bike 31 has the higher id.  Trip 43
# takes a minute over three hours and trip 47 three hours exactly, whatever their durations say.
TRIP_CSV = """trip_id,duration,start_date,start_station,start_terminal,end_date,end_station,end_terminal,bike_id,subscription_type,zip_code
41,50,6/2/2014 6:10,Harbour,3,6/2/2014 6:11,Observatory,5,7,Customer,
42,75,6/2/2014 5:55,Harbour,3,6/2/2014 5:57,Zoo,99,7,Customer,nil
43,20000,6/3/2014 12:00,Observatory,5,6/3/2014 15:01,Harbour,3,7,Subscriber,4021
44,90,6/3/2014 18:00,Harbour,3,6/3/2014 18:02,Mill Lane,4,7,Subscriber,4021
45,80,6/4/2014 9:5,Mill Lane,4,6/4/2014 9:6,Mill Lane,4,7,Subscriber,4021
46,70,6/1/2014 23:59,Mill Lane,4,6/2/2014 0:01,Harbour,3,7,Customer,
47,9999,6/5/2014 10:00,Mill Lane,4,6/5/2014 13:00,Harbour,3,31,Subscriber,00777
48,1,6/5/2014 9:00,Observatory,5,6/5/2014 9:00,Zoo,99,31,Subscriber,00777
"""

# So far north that a degree of longitude is short: the pair farthest apart in degrees isn't so in km.
STATION_CSV = """station_id,name,lat,lon,dock_count,landmark,installation
3,Harbour,70.0,20.0,11,Coast,3/9/2014
4,Mill Lane,70.0,24.0,23,Coast,3/10/2014
5,Observatory,72.5,21.0,27,Hills,2014-03-11
"""

LANGUAGE_LINES = ["name,link", "Java,u1", "Python,u2", "C++,u3", "JAVA,u4", "Ruby,u5,", "Go,", "Bad,name,u6"]

POST_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" CreationDate="2010-01-01T00:00:00.000" Tags="&lt;Java&gt;&lt;spring&gt;" />',
    '  <row Id="2" CreationDate="2010-05-01T00:00:00.000" Tags="&lt;java&gt;&lt;python&gt;&lt;c++&gt;" />',
    '  <row Id="3" CreationDate="2020-12-31T23:59:59.000" Tags="&lt;ruby&gt;&lt;go&gt;" />',
    '  <row Id="4" CreationDate="2009-12-31T23:59:59.000" Tags="&lt;java&gt;" />',
    '  <row Id="5" CreationDate="2021-01-01T00:00:00.000" Tags="&lt;java&gt;" />',
    '  <row Id="6" CreationDate="2015-01-01T00:00:00.000" />',
    '  <row Id="7" Tags="&lt;java&gt;" />',
    '  <row Id="8" CreationDate="2016-01-01T00:00:00.000" Tags="&lt;ja',
    "",
    '  <row Id="2" CreationDate="2010-05-01T00:00:00.000" Tags="&lt;java&gt;&lt;python&gt;&lt;c++&gt;" />',
    "</posts>",
]


def write_text(path: str, text: str) -> str:
    with open(path, "w") as f:
        f.write(text)
    return path


def language_df(spark: SparkSession):
    return spark.createDataFrame(list(enumerate(LANGUAGE_LINES)), "line_no int, line string")


def post_lines_df(spark: SparkSession):
    rows = [(i, "posts-a.xml", i, line) for i, line in enumerate(POST_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def at(hms: str) -> dt.datetime:
    h, m, *s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s[0] if s else 0, tzinfo=dt.timezone.utc)


def fare_rows(items):
    """items: (ride_id, driver_id, time, tip)."""
    return [(r, 1, d, at(t), "CARD", float(tip), 0.0, 10.0) for r, d, t, tip in items]


def ride_rows(items):
    """items: (ride_id, is_start, time, start_lon, start_lat, end_lon, end_lat)."""
    out = []
    for r, s, t, a, b, c, d in items:
        out.append((r, s, at(t), at(t), None if s else at(t), a, b, c, d, 1, 1, 1))
    return out


def rides_df(spark, items):
    return spark.createDataFrame(ride_rows(items), RIDES)


def fares_df(spark, items):
    return spark.createDataFrame(fare_rows(items), FARES)
