-- Monthly downtime and mean scheduled availability per offering.
WITH av AS (SELECT *, CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(start AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches("end", '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST("end" AS TIMESTAMP) END AS e_ts FROM availabilities WHERE type = 'daily' AND CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(start AS TIMESTAMP) END > TIMESTAMP '2023-11-14 23:59:59'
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
d AS (SELECT DISTINCT * FROM avail_rows)
SELECT service_offering, substr(start, 7, 4) || '-' || substr(start, 4, 2) AS month, count(*) AS days,
       CAST(sum(allowed_downtime) AS BIGINT) AS downtime_seconds, CAST(sum(scheduled_downtime) AS BIGINT) AS scheduled_seconds,
       avg(scheduled_availability) AS mean_availability
FROM d GROUP BY ALL
