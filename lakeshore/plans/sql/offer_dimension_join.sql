-- Every offer row with its live pickup branch and vehicle group.
WITH b AS (SELECT * FROM branches WHERE sys_deleted_flg = 0),
g AS (SELECT * FROM vehicle_groups WHERE sys_deleted_flg = 0)
SELECT o.protection, o.competitor, o.broker, o.mapped_scrs, o.mapped_fmod, o.mapped_crs, o.length_of_rent, o.pickup_date_time, o.pickup_station, o.return_date_time, o.return_station, o.tariff_type, o.payment_type, o.customer_no, o.mapped_mileage, o.point_of_sales, o.original_vehicle_category, o.original_crs, o.original_mileage, o.shop_detail, o.created_at, o.shop_date_time, o.converted_price, o.original_price, o.converted_currency, o.original_currency, o.original_sample_vehicle, o.rate_level, o.own_plan, o.year, o.month, o.day,
       CASE WHEN regexp_matches(trim(o.pickup_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(o.pickup_station) AS INTEGER) END AS branch_code,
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
FROM offers o
LEFT JOIN b ON b.brnc_code = CASE WHEN regexp_matches(trim(o.pickup_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(o.pickup_station) AS INTEGER) END
LEFT JOIN g ON g.vhgr_crs = o.mapped_crs
