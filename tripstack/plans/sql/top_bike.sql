WITH t AS (SELECT DISTINCT * FROM bike_trips),
u AS (SELECT bike_id, CAST(sum(duration) AS BIGINT) AS total_duration FROM t GROUP BY bike_id)
SELECT * FROM u ORDER BY total_duration DESC, bike_id LIMIT 1
