WITH s AS (SELECT DISTINCT ride_id, driver_id, event_time AS began FROM taxi_rides WHERE is_start),
e AS (SELECT DISTINCT ride_id, event_time AS ended FROM taxi_rides WHERE NOT is_start),
r AS (SELECT driver_id, epoch_us(began) AS b, epoch_us(ended) AS e FROM s JOIN e USING (ride_id) WHERE ended > began),
-- Times at which a driver's number of rides under way changes, midnights included.
m AS (SELECT driver_id, unnest(range(b // 86400000000 + 1, e // 86400000000 + 1)) * 86400000000 AS t, 0 AS step FROM r),
c AS (SELECT driver_id, t, sum(step) AS step FROM
      (SELECT driver_id, b AS t, 1 AS step FROM r UNION ALL SELECT driver_id, e, -1 FROM r UNION ALL SELECT * FROM m) GROUP BY ALL),
w AS (SELECT driver_id, t, sum(step) OVER d AS under_way, lead(t) OVER d AS next_t FROM c WINDOW d AS (PARTITION BY driver_id ORDER BY t)),
y AS (SELECT driver_id, CAST(make_timestamp(t) AS DATE) AS day, sum(next_t - t) / 1e6 AS busy_seconds FROM w WHERE under_way > 0 GROUP BY ALL),
f AS (SELECT DISTINCT * FROM taxi_fares),
p AS (SELECT driver_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day,
             sum(CAST(round(CAST(total_fare AS DOUBLE), 2) AS DECIMAL(12,2))) AS total FROM f GROUP BY ALL)
SELECT driver_id, day, busy_seconds, coalesce(total, 0) AS total, coalesce(total, 0) / (busy_seconds / 3600) AS per_hour
FROM y LEFT JOIN p USING (driver_id, day)
