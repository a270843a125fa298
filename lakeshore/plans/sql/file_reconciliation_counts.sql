-- Counts behind one dispatcher run.
WITH inp AS (SELECT key, size, modified_at, split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem FROM landed_files WHERE starts_with(key, 'landing/') AND size > 0),
outs AS (SELECT DISTINCT split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem FROM landed_files WHERE starts_with(key, 'processed/')),
errs AS (SELECT DISTINCT split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem FROM landed_files WHERE starts_with(key, 'errors/')),
open_inputs AS (SELECT * FROM inp WHERE stem NOT IN (SELECT stem FROM outs)),
pending AS (SELECT * FROM open_inputs WHERE (SELECT count(*) FROM errs) = 0 OR stem IN (SELECT stem FROM errs))
SELECT (SELECT count(*) FROM inp) AS input_files, (SELECT count(*) FROM outs) AS output_stems,
       (SELECT count(*) FROM errs) AS error_stems, (SELECT count(*) FROM open_inputs) AS pending_before_errors,
       (SELECT count(*) FROM pending) AS pending_before_deny, (SELECT count(*) FROM pending) AS pending
