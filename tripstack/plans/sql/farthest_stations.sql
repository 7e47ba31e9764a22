WITH s AS (SELECT * FROM bike_stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT a.station_id AS id_a, a.lat AS lat_a, a.lon AS lon_a, b.station_id AS id_b, b.lat AS lat_b, b.lon AS lon_b
      FROM s a JOIN s b ON a.station_id < b.station_id),
h AS (SELECT *, (pow(sin((radians(lat_b) - radians(lat_a)) / 2), 2)
          + cos(radians(lat_a)) * cos(radians(lat_b)) * pow(sin((radians(lon_b) - radians(lon_a)) / 2), 2)) AS hv FROM p)
SELECT id_a, id_b, 2 * 6371.0088 * atan2(sqrt(hv), sqrt(1 - hv)) AS distance_km
FROM h ORDER BY distance_km DESC, id_a, id_b LIMIT 1
