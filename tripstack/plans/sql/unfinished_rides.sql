WITH s AS (SELECT DISTINCT ride_id, event_time, taxi_id, driver_id FROM taxi_rides WHERE is_start)
SELECT * FROM s WHERE ride_id NOT IN (SELECT ride_id FROM taxi_rides WHERE NOT is_start)
