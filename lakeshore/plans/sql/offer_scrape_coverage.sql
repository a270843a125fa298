-- Scrape coverage per day folder, competitor and point of sale.
WITH r AS (SELECT *, count(*) AS copies FROM offers GROUP BY ALL)
SELECT make_date(year, month, day) AS folder_date, competitor, point_of_sales,
       CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(COALESCE(sum(copies) FILTER (WHERE CAST(created_at AS DATE) < make_date(year, month, day)), 0) AS BIGINT) AS late_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(COALESCE(sum(copies) FILTER (WHERE TRY_CAST(CASE WHEN converted_price IS NULL OR converted_price = 0 THEN original_price ELSE converted_price END AS DECIMAL(10,2)) IS NULL), 0) AS BIGINT) AS no_price,
       CAST(COALESCE(sum(copies) FILTER (WHERE substr(shop_detail, 6, 3) = 'GDS'), 0) AS BIGINT) AS gds_rows
FROM r GROUP BY make_date(year, month, day), competitor, point_of_sales
