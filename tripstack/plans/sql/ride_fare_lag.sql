-- Seconds from ride start to fare payment per fare driver; quantiles are the values at rank ceil(q * n).
WITH starts AS (
    SELECT ride_id, any_value(event_time) AS start_time
    FROM taxi_rides
    WHERE is_start
    GROUP BY ride_id
),
fares AS (
    SELECT ride_id, any_value(driver_id) AS driver_id, any_value(event_time) AS paid_time
    FROM taxi_fares
    GROUP BY ride_id
),
lags AS (
    SELECT f.driver_id,
           (epoch_us(f.paid_time) - epoch_us(s.start_time)) / 1e6 AS lag
    FROM starts s JOIN fares f USING (ride_id)
),
ranked AS (
    SELECT driver_id, lag,
           row_number() OVER (PARTITION BY driver_id ORDER BY lag) AS rn,
           count(*) OVER (PARTITION BY driver_id) AS n
    FROM lags
)
SELECT driver_id,
       count(*) AS fares,
       min(lag) AS min_lag,
       max(lag) FILTER (WHERE rn <= ceil(0.5 * n)) AS median_lag,
       max(lag) FILTER (WHERE rn <= ceil(0.9 * n)) AS p90_lag,
       max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 60) AS over_tolerance
FROM ranked
GROUP BY driver_id
