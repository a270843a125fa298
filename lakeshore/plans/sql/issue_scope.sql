-- Issue documents the boards load as of 2026-11-30.
SELECT i.id, i.board_id, i.key, CASE WHEN regexp_matches(i.fields.created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.created, '(Z|\+0000)$', '') AS TIMESTAMP) END AS created_at, CASE WHEN regexp_matches(i.fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END AS updated_at,
       i.fields.issuetype.name AS issue_type
FROM issues i JOIN boards b ON i.board_id = b.board_id
WHERE (i.fields.issuetype.name IS NULL OR NOT COALESCE(list_contains(b.excluded_task_types, i.fields.issuetype.name), false))
  AND COALESCE(CASE WHEN regexp_matches(i.fields.created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.created, '(Z|\+0000)$', '') AS TIMESTAMP) END >= TIMESTAMP '2025-11-30 00:00:00' OR CASE WHEN regexp_matches(i.fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END >= TIMESTAMP '2025-11-30 00:00:00', false)
