WITH c AS (SELECT trip_id, any_value(bike_id) AS bike_id, any_value(start_terminal) AS s, any_value(end_terminal) AS e,
                  any_value(start_date) AS sd, any_value(end_date) AS ed, count(*) AS copies
           FROM bike_trips GROUP BY trip_id)
SELECT trip_id, bike_id, copies,
       CASE WHEN s NOT IN (SELECT station_id FROM bike_stations) OR e NOT IN (SELECT station_id FROM bike_stations)
            THEN 'unknown_station' WHEN ed < sd THEN 'end_before_start' END AS problem
FROM c
