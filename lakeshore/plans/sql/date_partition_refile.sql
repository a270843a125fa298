-- Refile plan of exports under year/month/day folders.
WITH f AS (SELECT key, regexp_replace(key, '^.*/', '') AS name FROM landed_files WHERE starts_with(key, 'exports/')),
m AS (SELECT key, name, regexp_extract(name, '\d{4}_\d{2}_\d{2}', 0) AS mt FROM f),
d AS (SELECT *, CAST(try_strptime(mt, '%Y_%m_%d') AS DATE) AS dd FROM m),
t AS (SELECT *, CASE WHEN dd IS NOT NULL THEN 'refiled/' || strftime(dd, 'year=%Y/month=%m/day=%d') || '/' || name END AS target_key FROM d),
c AS (SELECT target_key, count(*) AS n FROM t WHERE target_key IS NOT NULL GROUP BY target_key)
SELECT t.key, t.target_key,
       CASE WHEN mt = '' THEN 'no_date' WHEN dd IS NULL THEN 'invalid_date'
            WHEN t.target_key IN (SELECT key FROM landed_files) THEN 'exists'
            WHEN c.n > 1 THEN 'collision' ELSE 'move' END AS status
FROM t LEFT JOIN c ON c.target_key = t.target_key
