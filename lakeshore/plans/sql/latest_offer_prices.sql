-- The daily price table as of 2026-11-30 (loaded_at, the run time, left null).
WITH b AS (SELECT * FROM branches WHERE sys_deleted_flg = 0),
g AS (SELECT * FROM vehicle_groups WHERE sys_deleted_flg = 0),
win AS (SELECT * FROM offers
        WHERE make_date(year, month, day) BETWEEN DATE '2026-11-15' AND DATE '2026-11-30'
          AND pickup_date_time >= TIMESTAMP '2026-11-29 00:00:00'),
ranked AS (
    SELECT *, CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END AS channel,
           row_number() OVER (PARTITION BY protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END ORDER BY created_at DESC NULLS FIRST, shop_date_time DESC NULLS LAST, CASE WHEN converted_price IS NULL OR converted_price = 0 THEN original_price ELSE converted_price END ASC NULLS FIRST, converted_price ASC NULLS FIRST, original_price ASC NULLS FIRST, converted_currency ASC NULLS FIRST, original_currency ASC NULLS FIRST, shop_detail ASC NULLS FIRST, original_sample_vehicle ASC NULLS FIRST, rate_level ASC NULLS FIRST, own_plan ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST, day ASC NULLS FIRST) AS rn
    FROM win),
latest AS (SELECT * FROM ranked WHERE rn = 1),
joined AS (
    SELECT o.*, CASE WHEN regexp_matches(trim(o.pickup_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(o.pickup_station) AS INTEGER) END AS branch_code,
       CAST(b.brnc_code AS VARCHAR) || ' ' || b.brnc_name AS branch_label,
       b.brnc_country_code_iso AS country,
       b.brnc_region_code AS region_code,
       b.brnc_region_code || ' ' || b.brnc_region AS region_label,
       b.brnc_pool_code AS pool_code,
       b.brnc_pool_code || ' ' || b.brnc_pool_name AS pool_label,
       CASE WHEN g.vhgr_type_code IN ('P','B','M') THEN 'C&B'
            WHEN g.vhgr_type_code = 'T' AND o.mapped_crs <> 'P' THEN 'C&B' ELSE 'V&T' END AS vehicle_type,
       CASE WHEN b.brnc_country_code_iso = 'MC' AND o.point_of_sales = 'FR' THEN 'Domestic'
            WHEN o.point_of_sales = b.brnc_country_code_iso THEN 'Domestic' ELSE 'Inbound' END AS market
    FROM latest o
    LEFT JOIN b ON b.brnc_code = CASE WHEN regexp_matches(trim(o.pickup_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(o.pickup_station) AS INTEGER) END
LEFT JOIN g ON g.vhgr_crs = o.mapped_crs),
daily AS (
    SELECT protection,
           CASE WHEN competitor <> 'Orbis' THEN 'Competitors' WHEN CASE WHEN regexp_matches(trim(protection), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(protection) AS INTEGER) END = 1 THEN 'Inclusive' ELSE 'Exclusive' END AS protection_own,
           CASE WHEN competitor = 'Orbis' THEN 'Orbis' WHEN CASE WHEN regexp_matches(trim(protection), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(protection) AS INTEGER) END = 1 THEN 'Inclusive' ELSE 'Exclusive' END AS protection_competitors,
           competitor, broker,
           shop_date_time AS shop_at, CAST(year(shop_date_time) AS VARCHAR) || '_' || CAST(weekofyear(shop_date_time) AS VARCHAR) AS shop_week, CAST(strftime(shop_date_time, '%Y%m%d') AS INTEGER) AS shop_date_id,
           CAST(DATE '2026-11-30' - CAST(shop_date_time AS DATE) AS INTEGER) AS days_since_shop,
           shop_detail, channel,
           TRY_CAST(CASE WHEN converted_price IS NULL OR converted_price = 0 THEN original_price ELSE converted_price END AS DECIMAL(10,2)) AS final_price,
           COALESCE(converted_currency, original_currency) AS final_currency,
           original_vehicle_category AS vehicle_category_original, original_crs AS crs_original,
           original_sample_vehicle AS sample_vehicle_original,
           mapped_scrs AS scrs_mapped, mapped_fmod AS fmod_mapped, mapped_crs AS crs_mapped,
           CASE WHEN mapped_crs LIKE '%E' THEN 'E' WHEN substr(mapped_crs, 4, 1) = 'H' THEN 'H' WHEN mapped_crs IN ('CCCC','FCCC','PCCC','CDHC','SFAC','SPAC','LFAC','XFAC') THEN 'O' WHEN substr(mapped_crs, 4, 1) = 'C' THEN 'E' ELSE 'O' END AS powertrain, vehicle_type,
           CASE WHEN regexp_matches(trim(length_of_rent), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(length_of_rent) AS INTEGER) END AS rental_days, length_of_rent AS rental_days_text,
           pickup_date_time AS pickup_at, strftime(pickup_date_time, '%Y-%m-%d') AS pickup_date,
           CAST(date_trunc('week', pickup_date_time) AS TIMESTAMP) AS pickup_week_start,
           CAST(year(pickup_date_time) AS VARCHAR) || '_' || CAST(weekofyear(pickup_date_time) AS VARCHAR) AS pickup_week, strftime(pickup_date_time, '%Y_%m') AS pickup_month,
           dayname(pickup_date_time) AS pickup_weekday, CAST(strftime(pickup_date_time, '%Y%m%d') AS INTEGER) AS pickup_date_id,
           return_date_time AS return_at, CAST(strftime(return_date_time, '%Y%m%d') AS INTEGER) AS return_date_id,
           branch_code, branch_label, country, region_code, region_label, pool_code, pool_label,
           return_station AS return_branch_code,
           CASE WHEN CASE WHEN regexp_matches(trim(pickup_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pickup_station) AS INTEGER) END = CASE WHEN regexp_matches(trim(return_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(return_station) AS INTEGER) END THEN 'N' ELSE 'Y' END AS one_way,
           tariff_type, payment_type, customer_no, CASE WHEN regexp_matches(trim(original_mileage), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(original_mileage) AS BIGINT) END AS mileage_original,
           mapped_mileage AS mileage_mapped, point_of_sales AS point_of_sale, market, rate_level, own_plan,
           1 AS record_sequence, CAST(NULL AS TIMESTAMP) AS loaded_at
    FROM joined
    WHERE pickup_date_time >= CASE WHEN country IN ('US','CA') THEN TIMESTAMP '2026-11-29 00:00:00'
                                   ELSE TIMESTAMP '2026-11-30 00:00:00' END)
SELECT * FROM daily
