-- The most recently modified warehouse file.
SELECT key, size, modified_at FROM landed_files WHERE starts_with(key, 'warehouse/')
ORDER BY modified_at DESC, key ASC LIMIT 1
