-- The last sprint id each latest issue document names.
WITH docs AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY board_id, id ORDER BY CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END DESC NULLS LAST, key ASC NULLS LAST, fields.summary ASC NULLS LAST, COALESCE(len(changelog.histories), 0) DESC) AS rn FROM issues) WHERE rn = 1),
h0 AS (SELECT board_id, id, fields.created AS created_raw, changelog.histories AS hs FROM docs),
h1 AS (SELECT board_id, id, created_raw, hs, unnest(range(1, len(hs) + 1)) AS hp FROM h0),
h2 AS (SELECT board_id, id, created_raw, hp, hs[hp].created AS h_created, hs[hp].items AS its FROM h1),
i1 AS (SELECT board_id, id, created_raw, hp, h_created, its, unnest(range(1, len(its) + 1)) AS ip FROM h2),
items AS (SELECT board_id, id, created_raw, hp, ip, h_created, its[ip] AS it FROM i1),
sp AS (SELECT * FROM items WHERE it.field = 'Sprint'),
sides AS (SELECT board_id, id, hp, ip, 0 AS side, it."from" AS txt FROM sp
          UNION ALL SELECT board_id, id, hp, ip, 1 AS side, it."to" AS txt FROM sp),
parts AS (SELECT board_id, id, hp, ip, side, string_split(txt, ',') AS ps FROM sides WHERE txt IS NOT NULL),
parts1 AS (SELECT *, unnest(range(1, len(ps) + 1)) AS tp FROM parts),
tokens AS (SELECT board_id, id, hp, ip, side, tp, CASE WHEN regexp_matches(trim(ps[tp]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ps[tp]) AS BIGINT) END AS sprint_id FROM parts1
           WHERE trim(ps[tp]) <> '' AND CASE WHEN regexp_matches(trim(ps[tp]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(ps[tp]) AS BIGINT) END IS NOT NULL),
active AS (SELECT board_id, id, sprint_id AS active_sprint_id FROM (
    SELECT *, row_number() OVER (PARTITION BY board_id, id ORDER BY hp DESC, ip DESC, side DESC, tp DESC) AS rn FROM tokens)
    WHERE rn = 1)
SELECT d.board_id, d.id, a.active_sprint_id FROM docs d LEFT JOIN active a ON a.board_id = d.board_id AND a.id = d.id
