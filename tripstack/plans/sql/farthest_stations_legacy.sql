WITH s AS (SELECT * FROM bike_stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT a.station_id AS id_a, a.lat AS lat_a, a.lon AS lon_a, b.station_id AS id_b, b.lat AS lat_b, b.lon AS lon_b
      FROM s a JOIN s b ON a.station_id < b.station_id),
top AS (SELECT * FROM p ORDER BY sqrt(pow(lon_a - lon_b, 2) + pow(lat_a - lat_b, 2)) DESC, id_a, id_b LIMIT 1),
h AS (SELECT *, (pow(sin((radians(lon_b) - radians(lon_a)) / 2), 2)
          + cos(radians(lon_a)) * cos(radians(lon_b)) * pow(sin((radians(lat_b) - radians(lat_a)) / 2), 2)) AS hv FROM top)
SELECT id_a, id_b, 2 * 3958.761 * atan2(sqrt(hv), sqrt(1 - hv)) AS distance FROM h
