-- Longest completed run per job and day of November 2026.
WITH done AS (SELECT run_id, job, CAST(day(start_at) AS INTEGER) AS day,
                 CAST(trunc((epoch_us(end_at) - epoch_us(start_at)) / 1000000.0) AS BIGINT) AS seconds
          FROM job_runs WHERE state = 'COMPLETED' AND year(start_at) = 2026 AND month(start_at) = 11 AND end_at IS NOT NULL),
one AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS rn FROM done) WHERE rn = 1)
SELECT job, day, max(seconds) AS max_seconds, count(*) AS runs FROM one GROUP BY job, day
