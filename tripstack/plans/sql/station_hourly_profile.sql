-- Departures per start terminal, ISO weekday and hour; share of the terminal's departures.
WITH trips AS (
    SELECT trip_id, any_value(start_terminal) AS start_terminal, any_value(start_date) AS start_date
    FROM bike_trips
    GROUP BY trip_id
),
cells AS (
    SELECT start_terminal, isodow(start_date) AS weekday, hour(start_date) AS hour, count(*) AS trips
    FROM trips
    GROUP BY 1, 2, 3
)
SELECT start_terminal, weekday, hour, trips,
       trips / sum(trips) OVER (PARTITION BY start_terminal) AS share
FROM cells
