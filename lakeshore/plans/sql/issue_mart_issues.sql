-- The mart's flat issue table as of 2026-11-30.
WITH scoped AS (
    SELECT i.* FROM issues i JOIN boards b ON i.board_id = b.board_id
    WHERE (i.fields.issuetype.name IS NULL OR NOT COALESCE(list_contains(b.excluded_task_types, i.fields.issuetype.name), false))
      AND COALESCE(CASE WHEN regexp_matches(i.fields.created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.created, '(Z|\+0000)$', '') AS TIMESTAMP) END >= TIMESTAMP '2025-11-30 00:00:00' OR CASE WHEN regexp_matches(i.fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(i.fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END >= TIMESTAMP '2025-11-30 00:00:00', false)),
docs AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY board_id, id ORDER BY CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END DESC NULLS LAST, key ASC NULLS LAST, fields.summary ASC NULLS LAST, COALESCE(len(changelog.histories), 0) DESC) AS rn FROM scoped) WHERE rn = 1),
bc AS (SELECT board_id, column_config.columns AS cols FROM boards),
bc1 AS (SELECT board_id, cols, unnest(range(1, len(cols) + 1)) AS cpos FROM bc),
bc2 AS (SELECT board_id, cpos, cols[cpos].name AS column_name, cols[cpos].statuses AS sts FROM bc1),
bc3 AS (SELECT board_id, cpos, column_name, sts, unnest(range(1, len(sts) + 1)) AS spos FROM bc2),
bc4 AS (SELECT board_id, cpos, spos, column_name, CASE WHEN regexp_matches(trim(sts[spos].id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(sts[spos].id) AS BIGINT) END AS status_id FROM bc3),
status_columns AS (
    SELECT board_id, status_id, column_name FROM (
        SELECT *, row_number() OVER (PARTITION BY board_id, status_id ORDER BY cpos DESC, spos DESC) AS rn
        FROM bc4 WHERE status_id IS NOT NULL) WHERE rn = 1),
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
    WHERE rn = 1),
epic_lookup AS (
    SELECT key AS lookup_key, fields.customfield_10006 AS lookup_name FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(fields.updated, '(Z|\+0000)$', '') AS TIMESTAMP) END DESC NULLS LAST,
                                      fields.customfield_10006 ASC NULLS LAST) AS rn
        FROM issues WHERE key IN (SELECT fields.customfield_10005 FROM issues)) WHERE rn = 1),
mart_issues AS (
    SELECT CASE WHEN regexp_matches(trim(d.id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(d.id) AS BIGINT) END AS issue_id, d.board_id, d.fields.summary AS summary, d.fields.customfield_10002 AS story_points,
           array_to_string(d.fields.labels, ',') AS labels, array_to_string(list_transform(list_filter(d.fields.components, lambda c: c.name IS NOT NULL AND c.name <> ''), lambda c: c.name), ',') AS components,
           d.fields.issuetype.name AS issue_type, CAST(CASE WHEN d.fields.flagged THEN 1 ELSE 0 END AS BIGINT) AS flagged,
           CASE WHEN regexp_matches(d.fields.resolutiondate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(d.fields.resolutiondate, '(Z|\+0000)$', '') AS TIMESTAMP) END AS resolved_at, d.fields.resolution.name AS resolution,
           d.fields.status.name AS status, sc.column_name, d.fields.customfield_11115.value AS environment,
           CASE WHEN regexp_matches(d.fields.created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$') THEN TRY_CAST(regexp_replace(d.fields.created, '(Z|\+0000)$', '') AS TIMESTAMP) END AS created_at, a.active_sprint_id, CASE WHEN d.fields.customfield_10005 IS NULL THEN d.fields.customfield_10006 ELSE e.lookup_name END AS epic_name,
           d.fields.priority.name AS priority_name, array_to_string(list_transform(list_filter(d.fields.fixVersions, lambda c: c.name IS NOT NULL AND c.name <> ''), lambda c: c.name), ',') AS fix_versions,
           d.fields.project.key AS project_key
    FROM docs d
    LEFT JOIN status_columns sc ON sc.board_id = d.board_id AND sc.status_id = CASE WHEN regexp_matches(trim(d.fields.status.id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(d.fields.status.id) AS BIGINT) END
    LEFT JOIN active a ON a.board_id = d.board_id AND a.id = d.id
    LEFT JOIN epic_lookup e ON e.lookup_key = d.fields.customfield_10005)
SELECT * FROM mart_issues
