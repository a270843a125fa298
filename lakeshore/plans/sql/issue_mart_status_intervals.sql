-- Time-in-status intervals of the mart issues.
WITH scoped AS (
    SELECT i.* FROM issues i JOIN boards b ON i.board_id = b.board_id
    WHERE (i.fields.issuetype.name IS NULL OR NOT COALESCE(list_contains(b.excluded_task_types, i.fields.issuetype.name), false))
      AND COALESCE(CASE WHEN regexp_matches(i.fields.created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.created, '(Z|\+0000)$', '') AS TIMESTAMP) END >= TIMESTAMP '2025-11-30 00:00:00' OR CASE WHEN regexp_matches(i.fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END >= TIMESTAMP '2025-11-30 00:00:00', false)),
docs AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY board_id, id ORDER BY CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END DESC NULLS LAST, key ASC NULLS LAST, fields.summary ASC NULLS LAST, COALESCE(len(changelog.histories), 0) DESC) AS rn FROM scoped) WHERE rn = 1),
h0 AS (SELECT board_id, id, fields.created AS created_raw, changelog.histories AS hs FROM docs),
h1 AS (SELECT board_id, id, created_raw, hs, unnest(range(1, len(hs) + 1)) AS hp FROM h0),
h2 AS (SELECT board_id, id, created_raw, hp, hs[hp].created AS h_created, hs[hp].items AS its FROM h1),
i1 AS (SELECT board_id, id, created_raw, hp, h_created, its, unnest(range(1, len(its) + 1)) AS ip FROM h2),
items AS (SELECT board_id, id, created_raw, hp, ip, h_created, its[ip] AS it FROM i1),
ch AS (SELECT board_id, id, created_raw, hp, ip, h_created, it FROM items
       WHERE it.field = 'status' AND it.fromString IS DISTINCT FROM it.toString),
chn AS (SELECT *, row_number() OVER (PARTITION BY board_id, id ORDER BY hp, ip) AS k FROM ch),
starts AS (
    SELECT board_id, id, 0 AS position, it.fromString AS status, created_raw AS ts FROM chn WHERE k = 1
    UNION ALL
    SELECT board_id, id, k AS position, it.toString AS status, h_created AS ts FROM chn),
iv AS (SELECT *, lead(ts) OVER (PARTITION BY board_id, id ORDER BY position) AS next_ts FROM starts),
ivp AS (SELECT CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS issue_id, board_id, CAST(position AS INTEGER) AS position, status,
               CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(ts, '(Z|\+0000)$', '') AS TIMESTAMP) END AS from_at, CASE WHEN regexp_matches(next_ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(next_ts, '(Z|\+0000)$', '') AS TIMESTAMP) END AS to_at FROM iv),
intervals AS (
    SELECT issue_id, board_id, position, status, from_at, to_at,
           CAST(floor((epoch_us(to_at) - epoch_us(from_at)) / 86400000000.0) AS BIGINT) AS days,
           CAST(CASE WHEN CAST(to_at AS DATE) >= CAST(from_at AS DATE)
                     THEN (5 * (((date_diff('day', DATE '1970-01-01', CAST(to_at AS DATE)) + 3) - ((((date_diff('day', DATE '1970-01-01', CAST(to_at AS DATE)) + 3)) % 7 + 7) % 7)) // 7) + least(((((date_diff('day', DATE '1970-01-01', CAST(to_at AS DATE)) + 3)) % 7 + 7) % 7), 5)) - (5 * (((date_diff('day', DATE '1970-01-01', CAST(from_at AS DATE)) + 3) - ((((date_diff('day', DATE '1970-01-01', CAST(from_at AS DATE)) + 3)) % 7 + 7) % 7)) // 7) + least(((((date_diff('day', DATE '1970-01-01', CAST(from_at AS DATE)) + 3)) % 7 + 7) % 7), 5))
                     ELSE (5 * (((date_diff('day', DATE '1970-01-01', CAST(to_at AS DATE) + 1) + 3) - ((((date_diff('day', DATE '1970-01-01', CAST(to_at AS DATE) + 1) + 3)) % 7 + 7) % 7)) // 7) + least(((((date_diff('day', DATE '1970-01-01', CAST(to_at AS DATE) + 1) + 3)) % 7 + 7) % 7), 5)) - (5 * (((date_diff('day', DATE '1970-01-01', CAST(from_at AS DATE) + 1) + 3) - ((((date_diff('day', DATE '1970-01-01', CAST(from_at AS DATE) + 1) + 3)) % 7 + 7) % 7)) // 7) + least(((((date_diff('day', DATE '1970-01-01', CAST(from_at AS DATE) + 1) + 3)) % 7 + 7) % 7), 5)) END AS BIGINT) AS business_days
    FROM ivp)
SELECT * FROM intervals
