-- Each listed board's sprints with parsed times.
WITH sp_rows AS (SELECT DISTINCT * FROM sprints WHERE board_id IN (SELECT board_id FROM boards)),
mart_sprints AS (
    SELECT id AS sprint_id, board_id, name, CASE WHEN regexp_matches(startDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(startDate, '(Z|\+0000)$', '') AS TIMESTAMP) END AS start_at, CASE WHEN regexp_matches(endDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(endDate, '(Z|\+0000)$', '') AS TIMESTAMP) END AS end_at,
           CASE WHEN regexp_matches(activatedDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(activatedDate, '(Z|\+0000)$', '') AS TIMESTAMP) END AS activated_at, CASE WHEN regexp_matches(completeDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(completeDate, '(Z|\+0000)$', '') AS TIMESTAMP) END AS complete_at FROM sp_rows)
SELECT * FROM mart_sprints
