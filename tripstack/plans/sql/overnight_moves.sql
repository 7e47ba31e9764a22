WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
moves AS (
  SELECT start_terminal AS terminal, start_date AS moved_at, -1 AS bikes FROM t
  UNION ALL SELECT end_terminal, end_date, 1 FROM t
), steps AS (SELECT terminal, moved_at, sum(bikes) AS bikes FROM moves GROUP BY ALL),
balances AS (
  SELECT terminal, CAST(moved_at AS DATE) AS day,
    CAST(sum(bikes) OVER (PARTITION BY terminal, CAST(moved_at AS DATE) ORDER BY moved_at) AS BIGINT) AS balance
  FROM steps
), days AS (
  SELECT terminal, day, greatest(-min(balance), 0) AS bikes_needed, greatest(max(balance), 0) AS docks_needed
  FROM balances GROUP BY terminal, day
), midnights AS (SELECT DISTINCT CAST(day AS TIMESTAMP) AS midnight FROM days),
latest AS (
  SELECT m.midnight, t.end_terminal, t.end_date FROM midnights m JOIN t ON t.start_date < m.midnight
  QUALIFY row_number() OVER (PARTITION BY m.midnight, t.bike_id ORDER BY t.start_date DESC, t.trip_id DESC) = 1
), parked AS (
  SELECT end_terminal AS terminal, CAST(midnight AS DATE) AS day, count(*) AS standing
  FROM latest WHERE end_date < midnight GROUP BY ALL
), all_days AS (
  SELECT days.*, coalesce(standing, 0) AS standing, dock_count
  FROM days JOIN bike_stations ON station_id = terminal LEFT JOIN parked USING (terminal, day)
)
SELECT terminal, day, standing, greatest(bikes_needed - standing, 0) AS bring,
  CASE WHEN dock_count IS NOT NULL THEN greatest(standing + docks_needed - dock_count, 0) END AS take
FROM all_days
