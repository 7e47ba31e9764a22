WITH t AS (SELECT DISTINCT * FROM bike_trips),
m AS (SELECT trip_id, bike_id, CAST(trunc((epoch_us(end_date) - epoch_us(start_date)) / 60000000.0) AS BIGINT) AS minutes FROM t)
SELECT * FROM m WHERE minutes > 180
