-- Column type changes between consecutive files of each warehouse table.
WITH wf AS (SELECT split_part(key, '/', 2) AS tbl, key, size,
                 regexp_extract(key, 'year=(\d+)/month=(\d+)/day=(\d+)', 1) || regexp_extract(key, 'year=(\d+)/month=(\d+)/day=(\d+)', 2)
                 || regexp_extract(key, 'year=(\d+)/month=(\d+)/day=(\d+)', 3) AS date_key, footer
          FROM landed_files WHERE starts_with(key, 'warehouse/') AND footer IS NOT NULL),
p AS (SELECT tbl, key, footer, lead(key) OVER w AS new_key, lead(date_key) OVER w AS new_date, lead(footer) OVER w AS new_footer
      FROM wf WINDOW w AS (PARTITION BY tbl ORDER BY date_key, key)),
a AS (SELECT tbl, new_key, new_date, unnest(footer) AS c FROM p WHERE new_key IS NOT NULL),
b AS (SELECT tbl, new_key, unnest(new_footer) AS n FROM p WHERE new_key IS NOT NULL)
SELECT a.tbl AS "table", a.c."column" AS "column", a.c.type AS old_type, a.new_key, a.new_date, b.n.type AS new_type
FROM a JOIN b ON a.tbl = b.tbl AND a.new_key = b.new_key AND a.c."column" = b.n."column"
WHERE a.c.type IS DISTINCT FROM b.n.type
