WITH l AS (SELECT * FROM post_lines
           WHERE regexp_matches(line, '^\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*"[^"<]*")*\s*/>\s*$')),
a AS (SELECT line_id, CAST(regexp_extract(line, '\sId="([^"]*)"', 1) AS BIGINT) AS post_id, regexp_extract(line, '\sPostTypeId="([^"]*)"', 1) AS kind,
             TRY_CAST(regexp_extract(line, '\sParentId="([^"]*)"', 1) AS BIGINT) AS parent_id,
             TRY_CAST(regexp_extract(line, '\sCreationDate="([^"]*)"', 1) AS TIMESTAMP) AS made,
             TRY_CAST(regexp_extract(line, '\sOwnerUserId="([^"]*)"', 1) AS BIGINT) AS user_id,
             coalesce(TRY_CAST(regexp_extract(line, '\sScore="([^"]*)"', 1) AS BIGINT), 0) AS score,
             regexp_extract_all(lower(replace(replace(replace(regexp_extract(line, '\sTags="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')), '<([^>]*)>', 1) AS tags
      FROM l QUALIFY row_number() OVER (PARTITION BY CAST(regexp_extract(line, '\sId="([^"]*)"', 1) AS BIGINT) ORDER BY line_id) = 1),
lw AS (SELECT line_no, lower(line) AS line FROM language_lines),
hd AS (SELECT line FROM lw ORDER BY line_no LIMIT 1),
lb AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lw WHERE line <> (SELECT line FROM hd)),
names AS (SELECT DISTINCT f[1] AS name FROM lb WHERE len(f) = 2),
t AS (SELECT DISTINCT post_id, made, unnest(tags) AS language FROM a WHERE kind = '1'),
q AS (SELECT * FROM t WHERE language IN (SELECT name FROM names)),
w AS (SELECT q.post_id, min(epoch_us(b.made) - epoch_us(q.made)) / 3.6e9 AS hours
      FROM (SELECT DISTINCT post_id, made FROM q) q JOIN a b ON b.parent_id = q.post_id AND b.kind = '2' AND b.made >= q.made GROUP BY ALL)
SELECT CAST(year(made) AS INTEGER) AS year, language, count(*) AS questions, count(hours) AS answered,
       count(*) FILTER (hours <= 24) AS within_day, median(hours) AS median_hours
FROM q LEFT JOIN w USING (post_id) WHERE year(made) BETWEEN 2010 AND 2020 GROUP BY ALL
