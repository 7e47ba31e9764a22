WITH t AS (SELECT DISTINCT * FROM bike_trips),
u AS (SELECT bike_id, sum(duration) AS total FROM t GROUP BY bike_id ORDER BY total DESC, bike_id LIMIT 1),
r AS (SELECT t.*, row_number() OVER (ORDER BY start_date, trip_id) AS seq FROM t JOIN u USING (bike_id))
SELECT CAST(seq AS INTEGER) AS seq, trip_id, bike_id, start_date, start_station, start_terminal, end_date, end_station,
       end_terminal, duration
FROM r WHERE seq <= 5
