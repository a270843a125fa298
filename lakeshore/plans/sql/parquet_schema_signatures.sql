-- Distinct footer schemas per warehouse table.
WITH wf AS (SELECT split_part(key, '/', 2) AS tbl, key, size,
                 regexp_extract(key, 'year=(\d+)/month=(\d+)/day=(\d+)', 1) || regexp_extract(key, 'year=(\d+)/month=(\d+)/day=(\d+)', 2)
                 || regexp_extract(key, 'year=(\d+)/month=(\d+)/day=(\d+)', 3) AS date_key, footer
          FROM landed_files WHERE starts_with(key, 'warehouse/') AND footer IS NOT NULL)
SELECT tbl AS "table", array_to_string(list_transform(footer, lambda c: c."column" || ':' || c.type), ',') AS signature,
       count(*) AS files, min(NULLIF(date_key, '')) AS first_date, max(NULLIF(date_key, '')) AS last_date,
       CAST(sum(size) AS BIGINT) AS bytes
FROM wf GROUP BY 1, 2
