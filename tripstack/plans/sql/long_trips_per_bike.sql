WITH t AS (SELECT DISTINCT * FROM bike_trips),
m AS (SELECT bike_id, CAST(trunc((epoch_us(end_date) - epoch_us(start_date)) / 60000000.0) AS BIGINT) AS minutes FROM t)
SELECT bike_id, count(*) FILTER (WHERE minutes > 180) AS long_trips, max(minutes) AS max_minutes
FROM m GROUP BY bike_id HAVING count(*) FILTER (WHERE minutes > 180) > 0
