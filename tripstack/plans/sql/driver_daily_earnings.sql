WITH f AS (SELECT DISTINCT * FROM taxi_fares)
SELECT driver_id, CAST(event_time AS DATE) AS day, count(*) AS fares,
       CAST(coalesce(sum(CAST(round(CAST(total_fare AS DOUBLE), 2) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS total,
       CAST(coalesce(sum(CAST(round(CAST(tip AS DOUBLE), 2) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS tips
FROM f GROUP BY ALL
