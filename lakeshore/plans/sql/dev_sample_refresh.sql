-- First two files per table of the 2026-11-30 and 2026-11-29 day folders.
WITH f AS (SELECT key, regexp_extract(key, '^warehouse/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/', 1) AS "table",
                  make_date(TRY_CAST(regexp_extract(key, '^warehouse/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/', 2) AS INTEGER), TRY_CAST(regexp_extract(key, '^warehouse/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/', 3) AS INTEGER),
                            TRY_CAST(regexp_extract(key, '^warehouse/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/', 4) AS INTEGER)) AS day
           FROM landed_files WHERE regexp_matches(key, '^warehouse/([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/')),
r AS (SELECT *, row_number() OVER (PARTITION BY "table", day ORDER BY key) AS rank FROM f
      WHERE day IN (DATE '2026-11-30', DATE '2026-11-29'))
SELECT "table", day, key, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 2
