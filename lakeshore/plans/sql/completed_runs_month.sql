-- Completed runs of November 2026.
WITH done AS (SELECT run_id, job, CAST(day(start_at) AS INTEGER) AS day,
                 CAST(trunc((epoch_us(end_at) - epoch_us(start_at)) / 1000000.0) AS BIGINT) AS seconds
          FROM job_runs WHERE state = 'COMPLETED' AND year(start_at) = 2026 AND month(start_at) = 11 AND end_at IS NOT NULL)
SELECT * FROM done
