WITH t AS (SELECT DISTINCT * FROM bike_trips),
e AS (SELECT start_terminal AS terminal, 1 AS d, 0 AS a FROM t UNION ALL SELECT end_terminal, 0, 1 FROM t)
SELECT terminal, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM e GROUP BY terminal
