SELECT count(DISTINCT bike_id) AS bikes FROM bike_trips
