"""Station-to-station geometry: all ordered pairs and the farthest pair."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.functions.geo import EARTH_RADIUS_MILES, haversine, planar_degrees

CELLS = 12  # per axis


def station_pairs(stations: DataFrame) -> DataFrame:
    """Every ordered pair of stations, self-pairs included: id_a, lat_a, lon_a, id_b, lat_b, lon_b.

    The output is n squared rows by definition.  The planner broadcasts one side if it is
    small enough and pairs partitions otherwise.
    """
    pts = stations.select("station_id", "lat", "lon")
    a = pts.select(F.col("station_id").alias("id_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = pts.select(
        F.col("station_id").alias("id_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b")
    )
    return a.crossJoin(b)


def station_distances(stations: DataFrame) -> DataFrame:
    """Planar degrees and great-circle km for every ordered pair (null without coordinates)."""
    p = station_pairs(stations)
    return p.select(
        "id_a",
        "id_b",
        planar_degrees("lat_a", "lon_a", "lat_b", "lon_b").alias("planar_deg"),
        haversine("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_km"),
    )


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))


def _farthest_pair(stations: DataFrame, axes: list[Column], distance: Column) -> DataFrame:
    """The located stations ``a`` and ``b`` (structs of station_id, lat, lon) with the largest ``distance``.

    ``distance`` must grow with the straight line between two points on ``axes``.  The space is cut into
    cells, at most CELLS per axis.  Only cells that may lie as far apart as the farthest two points known
    so far are searched, and in them only stations that may be that far from the other cell.
    """
    located = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    names = [f"x{k}" for k in range(len(axes))]
    # Of stations in one place, the smallest id decides every tie with other places.
    places = located.groupBy("lat", "lon").agg(F.min("station_id").alias("station_id"))
    places = places.select(F.struct("station_id", "lat", "lon").alias("station"), *[x.alias(n) for x, n in zip(axes, names)])
    extent = places.agg(F.count(F.lit(1)), *[f(n) for n in names for f in (F.min, F.max)]).first()
    if extent[0] < 2:  # all stations in one place
        pair = located.select(F.struct("station_id", "lat", "lon").alias("s")).orderBy("s").limit(2).agg(F.min("s").alias("a"), F.max("s").alias("b"))
        return pair.where("a.station_id < b.station_id")
    low, high = np.array(extent[1::2], dtype=float), np.array(extent[2::2], dtype=float)
    size = np.where(high > low, (high - low) / CELLS, 1.0)
    cell = reduce(lambda c, k: c * (CELLS + 1) + F.floor((F.col(names[k]) - float(low[k])) / float(size[k])), range(len(axes)), F.lit(0)).cast("long")
    places = places.withColumn("cell", cell)
    outward = _length([F.col(n) - float(m) for n, m in zip(names, (low + high) / 2)])
    boxes = places.groupBy("cell").agg(*[f(n) for f in (F.min, F.max) for n in names], *[F.max_by(n, F.struct(outward, "station")) for n in names]).collect()
    ids, (lows, highs, known) = [r[0] for r in boxes], np.array([r[1:] for r in boxes], dtype=float).reshape(len(boxes), 3, -1).swapaxes(0, 1)
    bound = max(np.sqrt(((known - x) ** 2).sum(axis=1)).max() for x in known) * (1 - 1e-9) - 1e-12  # rounding
    rows = []
    for i in range(len(ids)):
        reach = np.sqrt((np.maximum(highs[i] - lows, highs - lows[i]) ** 2).sum(axis=1))
        for j in np.flatnonzero(reach >= bound):
            if i <= j:
                rows += [(f"{i} {j}", side, ids[own], lows[other].tolist(), highs[other].tolist()) for side, own, other in (("a", i, int(j)), ("b", int(j), i))]
    near = stations.sparkSession.createDataFrame(rows, "pair string, side string, cell long, low array<double>, high array<double>")
    reach = _length([F.greatest(F.col(n) - F.col("low")[k], F.col("high")[k] - F.col(n)) for k, n in enumerate(names)])
    some = places.join(F.broadcast(near), "cell").where(reach >= float(bound)).select("pair", "side", "station")
    one, other = (some.where(F.col("side") == side).select("pair", F.col("station").alias(f"of_{side}")) for side in ("a", "b"))
    pairs = one.join(other, "pair").select(F.least("of_a", "of_b").alias("a"), F.greatest("of_a", "of_b").alias("b"))
    return pairs.where("a.station_id < b.station_id").orderBy(distance.desc(), "a.station_id", "b.station_id").limit(1)


_ENDS = ("a.lat", "a.lon", "b.lat", "b.lon")


def farthest_stations(stations: DataFrame) -> DataFrame:
    """The unordered pair of distinct located stations farthest apart: id_a < id_b, distance_km."""
    lat, lon = F.radians("lat"), F.radians("lon")
    km = haversine(*_ENDS)
    pair = _farthest_pair(stations, [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)], km)
    return pair.select(F.col("a.station_id").alias("id_a"), F.col("b.station_id").alias("id_b"), km.alias("distance_km"))


def farthest_stations_legacy(stations: DataFrame) -> DataFrame:
    """The original report's answer: the pair chosen by planar degrees, and a haversine fed
    longitudes where latitudes belong, with the radius in miles."""
    pair = _farthest_pair(stations, [F.col("lat"), F.col("lon")], planar_degrees(*_ENDS))
    return pair.select(
        F.col("a.station_id").alias("id_a"), F.col("b.station_id").alias("id_b"),
        haversine("a.lon", "a.lat", "b.lon", "b.lat", radius=EARTH_RADIUS_MILES).alias("distance"),
    )
