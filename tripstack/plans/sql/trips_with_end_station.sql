WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT t.trip_id, t.bike_id, t.end_date, t.end_terminal, s.name, s.lat, s.lon, s.dock_count, s.landmark
FROM t JOIN bike_stations s ON t.end_terminal = s.station_id
