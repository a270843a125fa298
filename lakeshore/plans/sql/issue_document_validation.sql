-- Required-field check of every issue row.
WITH v AS (
    SELECT id, CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS issue_id, board_id, key,
           CASE WHEN CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END IS NULL THEN 'id'
                WHEN key IS NULL THEN 'key'
                WHEN fields.summary IS NULL THEN 'summary'
                WHEN COALESCE(list_bool_or(list_transform(changelog.histories, lambda h: h.created IS NULL)), false) THEN 'history_created'
           END AS reason
    FROM issues)
SELECT id, issue_id, board_id, key, reason IS NULL AS valid, reason FROM v
