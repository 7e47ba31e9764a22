WITH f AS (SELECT DISTINCT * FROM taxi_fares),
s AS (SELECT upper(trim(payment_type)) AS payment, count(*) AS fares,
             CAST(coalesce(sum(CAST(round(CAST(total_fare AS DOUBLE), 2) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS total,
             CAST(coalesce(sum(CAST(round(CAST(tip AS DOUBLE), 2) AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS tips FROM f GROUP BY 1)
SELECT *, CASE WHEN total <> 0 THEN CAST(tips AS DOUBLE) / CAST(total AS DOUBLE) END AS tip_rate FROM s
