WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT CASE WHEN regexp_full_match(trim(zip_code), '[0-9]{5}') THEN trim(zip_code) END AS zip, count(*) AS trips
FROM t GROUP BY 1
