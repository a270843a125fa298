-- One issue document per board and id, the latest edit winning.
WITH docs AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY board_id, id ORDER BY CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END DESC NULLS LAST, key ASC NULLS LAST, fields.summary ASC NULLS LAST, COALESCE(len(changelog.histories), 0) DESC) AS rn FROM issues) WHERE rn = 1)
SELECT board_id, id, key, CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END AS updated_at, fields.summary AS summary FROM docs
