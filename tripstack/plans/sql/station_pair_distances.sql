WITH p AS (SELECT a.station_id AS id_a, a.lat AS lat_a, a.lon AS lon_a, b.station_id AS id_b, b.lat AS lat_b, b.lon AS lon_b
           FROM bike_stations a, bike_stations b),
h AS (SELECT *, (pow(sin((radians(lat_b) - radians(lat_a)) / 2), 2)
          + cos(radians(lat_a)) * cos(radians(lat_b)) * pow(sin((radians(lon_b) - radians(lon_a)) / 2), 2)) AS hv FROM p)
SELECT id_a, id_b, sqrt(pow(lon_a - lon_b, 2) + pow(lat_a - lat_b, 2)) AS planar_deg,
       2 * 6371.0088 * atan2(sqrt(hv), sqrt(1 - hv)) AS distance_km
FROM h
