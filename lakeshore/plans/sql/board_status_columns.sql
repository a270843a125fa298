-- Status id to board column, the last listing winning.
WITH bc AS (SELECT board_id, column_config.columns AS cols FROM boards),
bc1 AS (SELECT board_id, cols, unnest(range(1, len(cols) + 1)) AS cpos FROM bc),
bc2 AS (SELECT board_id, cpos, cols[cpos].name AS column_name, cols[cpos].statuses AS sts FROM bc1),
bc3 AS (SELECT board_id, cpos, column_name, sts, unnest(range(1, len(sts) + 1)) AS spos FROM bc2),
bc4 AS (SELECT board_id, cpos, spos, column_name, CASE WHEN regexp_matches(trim(sts[spos].id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(sts[spos].id) AS BIGINT) END AS status_id FROM bc3),
status_columns AS (
    SELECT board_id, status_id, column_name FROM (
        SELECT *, row_number() OVER (PARTITION BY board_id, status_id ORDER BY cpos DESC, spos DESC) AS rn
        FROM bc4 WHERE status_id IS NOT NULL) WHERE rn = 1)
SELECT board_id, status_id, column_name FROM status_columns
