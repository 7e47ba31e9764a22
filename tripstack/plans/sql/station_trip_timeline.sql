WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT start_station, row_number() OVER (PARTITION BY start_station ORDER BY start_date, trip_id) AS seq,
       trip_id, start_date, end_station, bike_id, duration
FROM t WHERE start_station IS NOT NULL
