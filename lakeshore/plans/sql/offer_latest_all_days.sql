-- Latest observation per search key over all offer rows.
WITH ranked AS (
    SELECT *, CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END AS channel,
           row_number() OVER (PARTITION BY protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END ORDER BY created_at DESC NULLS FIRST, shop_date_time DESC NULLS LAST, CASE WHEN converted_price IS NULL OR converted_price = 0 THEN original_price ELSE converted_price END ASC NULLS FIRST, converted_price ASC NULLS FIRST, original_price ASC NULLS FIRST, converted_currency ASC NULLS FIRST, original_currency ASC NULLS FIRST, shop_detail ASC NULLS FIRST, original_sample_vehicle ASC NULLS FIRST, rate_level ASC NULLS FIRST, own_plan ASC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST, day ASC NULLS FIRST) AS rn
    FROM offers)
SELECT protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, shop_detail, created_at, shop_date_time, converted_price, original_price, converted_currency, original_currency, original_sample_vehicle, rate_level, own_plan, year, month, day, channel FROM ranked WHERE rn = 1
