-- Non-empty landing files modified since 2026-11-01.
SELECT key, size, modified_at FROM landed_files
WHERE starts_with(key, 'landing/') AND size > 0 AND modified_at >= TIMESTAMP '2026-11-01 00:00:00'
