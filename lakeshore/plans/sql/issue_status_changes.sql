-- Every real status change of every issue row, in changelog array order.
WITH h0 AS (SELECT board_id, id, fields.created AS created_raw, changelog.histories AS hs FROM issues),
h1 AS (SELECT board_id, id, created_raw, hs, unnest(range(1, len(hs) + 1)) AS hp FROM h0),
h2 AS (SELECT board_id, id, created_raw, hp, hs[hp].created AS h_created, hs[hp].items AS its FROM h1),
i1 AS (SELECT board_id, id, created_raw, hp, h_created, its, unnest(range(1, len(its) + 1)) AS ip FROM h2),
items AS (SELECT board_id, id, created_raw, hp, ip, h_created, its[ip] AS it FROM i1)
SELECT id, board_id, CAST(hp - 1 AS INTEGER) AS history_pos, CAST(ip - 1 AS INTEGER) AS item_pos,
       CASE WHEN regexp_matches(h_created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(h_created, '(Z|\+0000)$', '') AS TIMESTAMP) END AS changed_at, it.fromString AS from_status, it.toString AS to_status,
       it."from" AS from_id, it."to" AS to_id
FROM items WHERE it.field = 'status' AND it.fromString IS DISTINCT FROM it.toString
