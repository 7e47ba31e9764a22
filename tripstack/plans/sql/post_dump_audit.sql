WITH x AS (SELECT *, regexp_matches(line, '^\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*"[^"<]*")*\s*/>\s*$') AS complete,
                  regexp_matches(line, '^\s*<row') AS starts FROM post_lines),
p AS (SELECT *, CAST(regexp_extract(line, '\sId="([^"]*)"', 1) AS BIGINT) AS post_id,
             regexp_extract(line, '\sPostTypeId="([^"]*)"', 1) = '1' AS question,
             regexp_matches(line, '\sCreationDate="') AS has_date,
             regexp_matches(line, '\sTags="[^"]') AS has_tags FROM x WHERE complete),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY line_id) > 1 AS rep FROM p),
pf AS (SELECT file_name, count(*) AS posts, count(*) FILTER (WHERE rep) AS repeats,
              count(*) FILTER (WHERE question AND NOT has_date) AS no_date,
              count(*) FILTER (WHERE question AND NOT has_tags) AS no_tags FROM r GROUP BY file_name),
lf AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE starts AND NOT complete) AS broken FROM x GROUP BY file_name)
SELECT lf.file_name, lf.lines, coalesce(pf.posts, 0) AS posts, lf.broken, coalesce(pf.repeats, 0) AS repeats,
       coalesce(pf.no_date, 0) AS no_date, coalesce(pf.no_tags, 0) AS no_tags
FROM lf LEFT JOIN pf USING (file_name)
