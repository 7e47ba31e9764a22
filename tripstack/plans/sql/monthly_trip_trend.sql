WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE subscription_type IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, subscription_type, count(*) AS trips FROM t GROUP BY ALL)
SELECT c.month, c.subscription_type, c.trips, c.trips - p.trips AS change
FROM c LEFT JOIN c p ON p.subscription_type = c.subscription_type AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = c.month
