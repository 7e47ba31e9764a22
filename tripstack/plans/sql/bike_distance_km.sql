WITH t AS (SELECT DISTINCT * FROM bike_trips),
j AS (SELECT t.trip_id, t.bike_id, s.lat AS lat_a, s.lon AS lon_a, e.lat AS lat_b, e.lon AS lon_b
      FROM t LEFT JOIN bike_stations s ON t.start_terminal = s.station_id
             LEFT JOIN bike_stations e ON t.end_terminal = e.station_id),
h AS (SELECT *, (pow(sin((radians(lat_b) - radians(lat_a)) / 2), 2)
          + cos(radians(lat_a)) * cos(radians(lat_b)) * pow(sin((radians(lon_b) - radians(lon_a)) / 2), 2)) AS hv FROM j),
d AS (SELECT bike_id, 2 * 6371.0088 * atan2(sqrt(hv), sqrt(1 - hv)) AS km FROM h)
SELECT bike_id, coalesce(sum(km), 0) AS distance_km, count(*) FILTER (WHERE km IS NULL) AS unknown_trips FROM d GROUP BY bike_id
