-- Runs by final state and failure share per job and month.
WITH r AS (SELECT job, strftime(start_at, '%Y-%m') AS month, upper(state) AS st FROM job_runs)
SELECT job, month, count(*) AS runs, count(*) FILTER (WHERE st = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE st = 'FAILED') AS failed, count(*) FILTER (WHERE st = 'RUNNING') AS running,
       count(*) FILTER (WHERE st NOT IN ('COMPLETED', 'FAILED', 'RUNNING')) AS other,
       CAST(count(*) - count(*) FILTER (WHERE st = 'COMPLETED') - count(*) FILTER (WHERE st = 'RUNNING') AS DOUBLE) / count(*) AS failure_share
FROM r GROUP BY job, month
