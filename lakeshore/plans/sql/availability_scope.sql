-- Availability rows the availability load takes (no delta).
SELECT * FROM availabilities WHERE type = 'daily' AND CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(start AS TIMESTAMP) END > TIMESTAMP '2023-11-14 23:59:59'
      AND CASE WHEN regexp_matches(start, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_CAST(start AS TIMESTAMP) END < TIMESTAMP '2026-12-01 00:00:00'
