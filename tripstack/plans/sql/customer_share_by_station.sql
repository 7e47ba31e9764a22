WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT start_terminal, count(*) AS trips, count(*) FILTER (WHERE subscription_type = 'Customer') AS customer_trips,
       (count(*) FILTER (WHERE subscription_type = 'Customer')) / count(*) AS customer_share
FROM t GROUP BY start_terminal
