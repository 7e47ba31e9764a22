"""Fixed schemas of the raw inputs and of the typed tables built from them."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Trip CSV columns in file order.
TRIPS = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("duration", LongType()),
        StructField("start_date", TimestampNTZType()),
        StructField("start_station", StringType()),
        StructField("start_terminal", LongType()),
        StructField("end_date", TimestampNTZType()),
        StructField("end_station", StringType()),
        StructField("end_terminal", LongType()),
        StructField("bike_id", LongType()),
        StructField("subscription_type", StringType()),
        StructField("zip_code", StringType()),
    ]
)

# Station CSV columns in file order; the typed table adds an always-null ``notes``.
STATIONS = StructType(
    [
        StructField("station_id", LongType()),
        StructField("name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("dock_count", IntegerType()),
        StructField("landmark", StringType()),
        StructField("installation", StringType()),
    ]
)

RIDES = StructType(
    [
        StructField("ride_id", LongType()),
        StructField("is_start", BooleanType()),
        StructField("event_time", TimestampType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("start_lon", DoubleType()),
        StructField("start_lat", DoubleType()),
        StructField("end_lon", DoubleType()),
        StructField("end_lat", DoubleType()),
        StructField("passenger_cnt", ShortType()),
        StructField("taxi_id", LongType()),
        StructField("driver_id", LongType()),
    ]
)

FARES = StructType(
    [
        StructField("ride_id", LongType()),
        StructField("taxi_id", LongType()),
        StructField("driver_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("payment_type", StringType()),
        StructField("tip", FloatType()),
        StructField("tolls", FloatType()),
        StructField("total_fare", FloatType()),
    ]
)

POST_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

LANGUAGE_LINES = StructType([StructField("line_no", IntegerType()), StructField("line", StringType())])

# Attributes of a post ``<row .../>`` element, read as text; ``from_xml`` prefixes them with "_".
POST_ATTRIBUTES = [
    "Id",
    "PostTypeId",
    "ParentId",
    "CreationDate",
    "Score",
    "ViewCount",
    "Body",
    "OwnerUserId",
    "Title",
    "Tags",
    "AnswerCount",
    "CommentCount",
]
POST_ELEMENT = StructType([StructField(f"_{name}", StringType()) for name in POST_ATTRIBUTES])
