-- Epic name of each latest issue document, from the issue its epic key names.
WITH docs AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY board_id, id ORDER BY CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END DESC NULLS LAST, key ASC NULLS LAST, fields.summary ASC NULLS LAST, COALESCE(len(changelog.histories), 0) DESC) AS rn FROM issues) WHERE rn = 1),
epic_lookup AS (
    SELECT key AS lookup_key, fields.customfield_10006 AS lookup_name FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END DESC NULLS LAST,
                                      fields.customfield_10006 ASC NULLS LAST) AS rn
        FROM issues WHERE key IN (SELECT fields.customfield_10005 FROM issues)) WHERE rn = 1)
SELECT d.board_id, d.id, d.fields.customfield_10005 AS epic_key, CASE WHEN d.fields.customfield_10005 IS NULL THEN d.fields.customfield_10006 ELSE e.lookup_name END AS epic_name
FROM docs d LEFT JOIN epic_lookup e ON e.lookup_key = d.fields.customfield_10005
