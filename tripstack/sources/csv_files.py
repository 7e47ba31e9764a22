"""Trip and station CSV files with fixed column order.

Files are read with every column as text; any line equal to the header is dropped
wherever it occurs (several files, or a header repeated mid-file), empty fields are
null, quoted fields may hold commas.  Values are then cast under ANSI rules, so a
non-numeric number or an unparseable date fails the job instead of turning null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstack.schemas import STATIONS, TRIPS

# Date format of the trip files: month/day/year hour:minute, without zero padding.
TRIP_DATE_FORMAT = "M/d/yyyy H:m"


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def _read_text_columns(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    raw = (
        spark.read.schema(_text_schema(schema))
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    is_header = reduce(lambda a, b: a & b, [F.col(f.name) == F.lit(f.name) for f in schema.fields])
    return raw.where(~F.coalesce(is_header, F.lit(False)))


def read_trips_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed trips from trip CSV files (columns as in ``schemas.TRIPS``)."""
    raw = _read_text_columns(spark, path, TRIPS)
    cols = []
    for f in TRIPS.fields:
        c = F.col(f.name)
        if f.name in ("start_date", "end_date"):
            c = F.to_timestamp_ntz(c, F.lit(TRIP_DATE_FORMAT))
            # Parsing fails on a malformed date under ANSI; an empty field stays null.
        elif f.dataType != StringType():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_stations_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed stations from station CSV files plus an always-null ``notes`` column."""
    raw = _read_text_columns(spark, path, STATIONS)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STATIONS.fields]
    return raw.select(*cols, F.lit(None).cast("string").alias("notes"))
