-- Inputs, processed inputs and waits per source and landing day.
WITH inp AS (SELECT split_part(key, '/', 2) AS source, CAST(modified_at AS DATE) AS day, modified_at, split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem
             FROM landed_files WHERE starts_with(key, 'landing/')),
fo AS (SELECT split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem, min(modified_at) AS first_out FROM landed_files WHERE starts_with(key, 'processed/') GROUP BY 1),
w AS (SELECT i.*, f.first_out, CAST(trunc((epoch_us(f.first_out) - epoch_us(i.modified_at)) / 1000000.0) AS BIGINT) AS wait
      FROM inp i LEFT JOIN fo f ON f.stem = i.stem)
SELECT source, day, count(*) AS inputs, count(first_out) AS processed, avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM w GROUP BY source, day
