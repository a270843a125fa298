-- Every pending file with its dispatch batch of ten.
WITH inp AS (SELECT key, size, modified_at, split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem FROM landed_files WHERE starts_with(key, 'landing/') AND size > 0),
outs AS (SELECT DISTINCT split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem FROM landed_files WHERE starts_with(key, 'processed/')),
errs AS (SELECT DISTINCT split_part(regexp_replace(key, '^.*/', ''), '_timestamp', 1) AS stem FROM landed_files WHERE starts_with(key, 'errors/')),
open_inputs AS (SELECT * FROM inp WHERE stem NOT IN (SELECT stem FROM outs)),
pending AS (SELECT * FROM open_inputs WHERE (SELECT count(*) FROM errs) = 0 OR stem IN (SELECT stem FROM errs))
SELECT key, CAST((row_number() OVER (ORDER BY key) - 1) // 10 + 1 AS BIGINT) AS batch, CAST(json_object('Records', json_array(json_object('s3', json_object('bucket', json_object('name', 'landing-bucket'), 'object', json_object('key', key, 'size', size))))) AS VARCHAR) AS body FROM pending
