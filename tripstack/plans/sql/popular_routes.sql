WITH t AS (SELECT DISTINCT * FROM bike_trips),
r AS (SELECT start_terminal, end_terminal, count(*) AS trips FROM t GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_terminal, end_terminal) AS INTEGER) AS rank, *
FROM r ORDER BY trips DESC, start_terminal, end_terminal LIMIT 10
