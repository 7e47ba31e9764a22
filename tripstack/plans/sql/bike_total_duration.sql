WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT bike_id, CAST(sum(duration) AS BIGINT) AS total_duration FROM t GROUP BY bike_id
