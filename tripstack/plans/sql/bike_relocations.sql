WITH t AS (SELECT DISTINCT * FROM bike_trips),
l AS (SELECT bike_id, lag(trip_id) OVER w AS prev_trip_id, trip_id AS next_trip_id, lag(end_terminal) OVER w AS from_terminal,
             start_terminal AS to_terminal, lag(end_date) OVER w AS prev_end, start_date
      FROM t WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, trip_id))
SELECT bike_id, prev_trip_id, next_trip_id, from_terminal, to_terminal,
       CAST(trunc((epoch_us(start_date) - epoch_us(prev_end)) / 60000000.0) AS BIGINT) AS gap_minutes
FROM l WHERE prev_trip_id IS NOT NULL AND from_terminal <> to_terminal
