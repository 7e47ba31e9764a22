WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT start_station, CAST(trunc(sum(duration) / count(*)) AS BIGINT) AS avg_duration
FROM t WHERE start_station IS NOT NULL GROUP BY start_station
