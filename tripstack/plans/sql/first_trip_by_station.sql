WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE start_station IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY start_station ORDER BY start_date, trip_id) AS n FROM t)
SELECT start_station, trip_id, start_date, end_station, bike_id, duration FROM r WHERE n = 1
