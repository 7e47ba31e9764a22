WITH lw AS (SELECT line_no, lower(line) AS line FROM language_lines),
hd AS (SELECT line FROM lw ORDER BY line_no LIMIT 1),
lb AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lw WHERE line <> (SELECT line FROM hd))
SELECT DISTINCT f[1] AS name FROM lb WHERE len(f) = 2
