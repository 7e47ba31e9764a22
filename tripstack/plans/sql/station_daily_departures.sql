WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT start_terminal, CAST(start_date AS DATE) AS day, count(*) AS departures FROM t GROUP BY ALL
