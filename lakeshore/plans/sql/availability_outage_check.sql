-- Reported downtime beside the time covered by logged outages, per availability record.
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
                                 "end" ASC NULLS LAST, raw_export ASC NULLS LAST) AS rn FROM outage_rows) WHERE rn = 1),
av AS (SELECT *, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(start AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches("end", '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST("end" AS TIMESTAMP) END AS e_ts FROM availabilities WHERE type = 'daily' AND CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(start AS TIMESTAMP) END > TIMESTAMP '2023-11-14 23:59:59'
      AND CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(start AS TIMESTAMP) END < TIMESTAMP '2026-12-01 00:00:00'),
avail_rows AS (
    SELECT strftime(CASE WHEN ((((s_ts - INTERVAL 2 HOUR)) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin') = s_ts THEN (s_ts - INTERVAL 2 HOUR) ELSE ((s_ts) AT TIME ZONE 'Europe/Berlin') AT TIME ZONE 'UTC' END, '%d.%m.%Y %H:%M:%S') AS start, strftime(CASE WHEN ((((e_ts - INTERVAL 2 HOUR)) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin') = e_ts THEN (e_ts - INTERVAL 2 HOUR) ELSE ((e_ts) AT TIME ZONE 'Europe/Berlin') AT TIME ZONE 'UTC' END, '%d.%m.%Y %H:%M:%S') AS "end",
           upper(substr(type, 1, 1)) || lower(substr(type, 2)) AS type,
           regexp_replace(split_part(display_name, '|', 1), '\s+$', '') AS service_offering,
           regexp_replace(split_part(display_name, '|', 2), '^\s+', '') AS service_commitment,
           CAST((epoch_us(CASE WHEN regexp_matches(absolute_downtime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(absolute_downtime AS TIMESTAMP) END) - epoch_us(TIMESTAMP '1970-01-01 00:00:00')) // 1000000 AS BIGINT) AS allowed_downtime,
           CAST((epoch_us(CASE WHEN regexp_matches(scheduled_downtime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(scheduled_downtime AS TIMESTAMP) END) - epoch_us(TIMESTAMP '1970-01-01 00:00:00')) // 1000000 AS BIGINT) AS scheduled_downtime,
           TRY_CAST(NULLIF(scheduled_availability, '') AS DOUBLE) AS scheduled_availability
    FROM av WHERE s_ts IS NOT NULL AND e_ts IS NOT NULL),
logged AS (
    SELECT * FROM (
        SELECT number, regexp_replace(cmdb_ci, '^\s+|\s+$', '', 'g') AS service, strptime(nullif("begin", ''), '%d.%m.%Y %H:%M:%S') AS b,
               CASE WHEN "end" = '' THEN TIMESTAMP '2026-12-01' ELSE strptime("end", '%d.%m.%Y %H:%M:%S') END AS e
        FROM one) WHERE e > b),
reported AS (
    SELECT row_number() OVER () AS id, regexp_replace(service_offering, '^\s+|\s+$', '', 'g') AS service_offering, strptime(start, '%d.%m.%Y %H:%M:%S') AS start_at,
           strptime("end", '%d.%m.%Y %H:%M:%S') AS end_at, allowed_downtime AS reported_seconds FROM avail_rows),
cut AS (
    SELECT id, greatest(b, start_at) AS b, least(e, end_at) AS e FROM reported JOIN logged ON service = service_offering AND b < end_at AND e > start_at AND start_at < end_at),
fresh AS (
    SELECT id, b, e, max(e) OVER (PARTITION BY id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM cut),
summed AS (
    SELECT id, CAST(sum(greatest(0, epoch(e) - epoch(greatest(b, coalesce(until, b))))) AS BIGINT) AS seconds, count(*) AS outages FROM fresh GROUP BY id)
SELECT service_offering, start_at, end_at, reported_seconds, coalesce(seconds, 0) AS outage_seconds, coalesce(outages, 0) AS outages,
       reported_seconds - coalesce(seconds, 0) AS difference
FROM reported LEFT JOIN summed USING (id)
