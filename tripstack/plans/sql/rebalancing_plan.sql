WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
moves AS (
  SELECT start_terminal AS terminal, start_date AS moved_at, -1 AS bikes FROM t
  UNION ALL SELECT end_terminal, end_date, 1 FROM t
), steps AS (SELECT terminal, moved_at, CAST(sum(bikes) AS BIGINT) AS bikes FROM moves GROUP BY ALL),
balances AS (
  SELECT terminal, CAST(moved_at AS DATE) AS day, bikes,
    CAST(sum(bikes) OVER (PARTITION BY terminal, CAST(moved_at AS DATE) ORDER BY moved_at) AS BIGINT) AS balance
  FROM steps
), days AS (
  SELECT terminal, day, greatest(-min(balance), 0) AS bikes_needed, greatest(max(balance), 0) AS docks_needed,
    CAST(sum(bikes) AS BIGINT) AS net
  FROM balances GROUP BY terminal, day
)
SELECT terminal, day, bikes_needed, docks_needed, net, bikes_needed + docks_needed <= dock_count AS fits
FROM days JOIN bike_stations ON station_id = terminal
