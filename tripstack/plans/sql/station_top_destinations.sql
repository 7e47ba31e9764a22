WITH t AS (SELECT DISTINCT * FROM bike_trips),
r AS (SELECT start_terminal, end_terminal, count(*) AS trips FROM t GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY start_terminal ORDER BY trips DESC, end_terminal) AS rank FROM r)
SELECT start_terminal, CAST(rank AS INTEGER) AS rank, end_terminal, trips FROM k WHERE rank <= 3
