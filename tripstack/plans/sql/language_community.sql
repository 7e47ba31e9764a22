WITH l AS (SELECT * FROM post_lines
           WHERE regexp_matches(line, '^\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*"[^"<]*")*\s*/>\s*$')),
a AS (SELECT line_id, CAST(regexp_extract(line, '\sId="([^"]*)"', 1) AS BIGINT) AS post_id, regexp_extract(line, '\sPostTypeId="([^"]*)"', 1) AS kind,
             TRY_CAST(regexp_extract(line, '\sParentId="([^"]*)"', 1) AS BIGINT) AS parent_id,
             TRY_CAST(regexp_extract(line, '\sCreationDate="([^"]*)"', 1) AS TIMESTAMP) AS made,
             TRY_CAST(regexp_extract(line, '\sOwnerUserId="([^"]*)"', 1) AS BIGINT) AS user_id,
             regexp_extract_all(lower(replace(replace(replace(regexp_extract(line, '\sTags="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')), '<([^>]*)>', 1) AS tags
      FROM l QUALIFY row_number() OVER (PARTITION BY CAST(regexp_extract(line, '\sId="([^"]*)"', 1) AS BIGINT) ORDER BY line_id) = 1),
lw AS (SELECT line_no, lower(line) AS line FROM language_lines),
hd AS (SELECT line FROM lw ORDER BY line_no LIMIT 1),
lb AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM lw WHERE line <> (SELECT line FROM hd)),
names AS (SELECT DISTINCT f[1] AS name FROM lb WHERE len(f) = 2),
t AS (SELECT DISTINCT post_id, unnest(tags) AS language FROM a WHERE kind = '1'),
q AS (SELECT * FROM t WHERE language IN (SELECT name FROM names)),
act AS (
  SELECT DISTINCT a.user_id, q.language, year(a.made) AS year
  FROM a JOIN q ON q.post_id = CASE a.kind WHEN '1' THEN a.post_id WHEN '2' THEN a.parent_id END
  WHERE a.user_id IS NOT NULL AND a.made IS NOT NULL
), marked AS (
  SELECT *, EXISTS (FROM act b WHERE b.user_id = c.user_id AND b.language = c.language AND b.year < c.year) AS known,
    EXISTS (FROM act b WHERE b.user_id = c.user_id AND b.language <> c.language AND b.year < c.year) AS elsewhere,
    EXISTS (FROM act b WHERE b.user_id = c.user_id AND b.language = c.language AND b.year = c.year - 1) AS stayed
  FROM act c
)
SELECT CAST(year AS INTEGER) AS year, language, count(*) AS users, count(*) FILTER (NOT known) AS newcomers,
  count(*) FILTER (NOT known AND elsewhere) AS switched, count(*) FILTER (stayed) AS kept
FROM marked WHERE year BETWEEN 2010 AND 2020 GROUP BY year, language
