WITH events AS (
  SELECT *, start_lon BETWEEN -74.05 AND -73.70 AND end_lon BETWEEN -74.05 AND -73.70
    AND start_lat BETWEEN 40.50 AND 41.00 AND end_lat BETWEEN 40.50 AND 41.00 AS inside
  FROM taxi_rides
), s AS (SELECT DISTINCT ride_id, event_time, driver_id, inside FROM events WHERE is_start),
e AS (SELECT DISTINCT ride_id, event_time, driver_id, inside FROM events WHERE NOT is_start),
f AS (SELECT DISTINCT ride_id, event_time, driver_id, payment_type, tip, tolls, total_fare FROM taxi_fares),
ids AS (SELECT ride_id FROM taxi_rides UNION SELECT ride_id FROM taxi_fares)
SELECT ride_id, coalesce(s.driver_id, e.driver_id, f.driver_id) AS driver_id,
  s.event_time AS started_at, e.event_time AS ended_at, f.event_time AS paid_at,
  coalesce(s.inside, e.inside) AS in_city, payment_type, tip, tolls, total_fare,
  CASE WHEN s.ride_id IS NULL AND e.ride_id IS NULL THEN 'no_ride' WHEN s.ride_id IS NULL THEN 'no_start'
    WHEN e.ride_id IS NULL THEN 'no_end' WHEN f.ride_id IS NULL THEN 'no_fare' ELSE 'complete' END AS state
FROM ids LEFT JOIN s USING (ride_id) LEFT JOIN e USING (ride_id) LEFT JOIN f USING (ride_id)
