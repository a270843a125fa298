-- Monthly outage count and seconds per affected item.
WITH sc AS (SELECT *, CASE WHEN NOT COALESCE(json_valid(u_custom_export_fields), false) THEN 'malformed' WHEN json_type(u_custom_export_fields) = 'NULL' THEN 'empty' WHEN json_type(u_custom_export_fields) <> 'OBJECT' THEN 'not_object' WHEN len(json_keys(u_custom_export_fields)) = 0 THEN 'empty' WHEN NOT (list_contains(json_keys(u_custom_export_fields), 'task_number.cmdb_ci') AND list_contains(json_keys(u_custom_export_fields), 'task_number.short_description') AND list_contains(json_keys(u_custom_export_fields), 'task_number.ref_incident.u_workstation')) THEN 'missing_key' END AS reason, CASE WHEN regexp_matches("begin", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$') THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(regexp_extract("begin", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract("begin", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract("begin", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract("begin", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract("begin", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 5) AS INTEGER), CAST(regexp_extract("begin", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 6) AS INTEGER)) AS TIMESTAMP) END AS b_ts, CASE WHEN regexp_matches("end", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$') THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(regexp_extract("end", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract("end", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract("end", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract("end", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract("end", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 5) AS INTEGER), CAST(regexp_extract("end", '^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', 6) AS INTEGER)) AS TIMESTAMP) END AS e_ts
       FROM outages WHERE type = 'planned' OR u_affected_services <> ''),
ok AS (SELECT * FROM sc WHERE reason IS NULL AND ("begin" = '' OR b_ts IS NOT NULL) AND ("end" = '' OR e_ts IS NOT NULL)),
outage_rows AS (
    SELECT number, cmdb_ci, type, sys_updated_on, u_custom_export_fields AS raw_export,
           CASE WHEN "begin" = '' THEN '' ELSE strftime(CASE WHEN ((((b_ts - INTERVAL 2 HOUR)) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin') = b_ts THEN (b_ts - INTERVAL 2 HOUR) ELSE ((b_ts) AT TIME ZONE 'Europe/Berlin') AT TIME ZONE 'UTC' END, '%d.%m.%Y %H:%M:%S') END AS "begin",
           CASE WHEN "end" = '' THEN '' ELSE strftime(CASE WHEN ((((e_ts - INTERVAL 2 HOUR)) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin') = e_ts THEN (e_ts - INTERVAL 2 HOUR) ELSE ((e_ts) AT TIME ZONE 'Europe/Berlin') AT TIME ZONE 'UTC' END, '%d.%m.%Y %H:%M:%S') END AS "end",
           task_number,
           json_extract_string(u_custom_export_fields, '$."task_number.cmdb_ci"') AS "task_number.cmdb_ci", json_extract_string(u_custom_export_fields, '$."task_number.short_description"') AS "task_number.short_description", json_extract_string(u_custom_export_fields, '$."task_number.ref_incident.u_workstation"') AS "task_number.ref_incident.u_workstation",
           TRY_CAST(json_extract(u_custom_export_fields, '$.duration_seconds') AS BIGINT) AS duration,
           u_affected_services
    FROM ok),
one AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY sys_updated_on DESC NULLS LAST, "begin" ASC NULLS LAST,
                                 "end" ASC NULLS LAST, raw_export ASC NULLS LAST) AS rn FROM outage_rows) WHERE rn = 1)
SELECT cmdb_ci, CASE WHEN "begin" <> '' THEN substr("begin", 7, 4) || '-' || substr("begin", 4, 2) END AS month,
       count(DISTINCT number) AS outages, CAST(sum(duration) AS BIGINT) AS total_seconds,
       CAST(count(*) FILTER (WHERE "end" = '') AS BIGINT) AS open_outages
FROM one GROUP BY ALL
