-- Periods of equal price and currency per search key.
WITH priced AS (
    SELECT *, CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END AS channel,
           TRY_CAST(CASE WHEN converted_price IS NULL OR converted_price = 0 THEN original_price ELSE converted_price END AS DECIMAL(10,2)) AS final_price,
           COALESCE(converted_currency, original_currency) AS final_currency
    FROM offers),
observed AS (
    SELECT protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, channel, created_at, final_price, final_currency FROM priced WHERE final_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, channel, created_at
                               ORDER BY shop_date_time DESC NULLS LAST, final_price, final_currency NULLS FIRST) = 1),
compared AS (
    SELECT *, row_number() OVER w = 1 OR final_price <> lag(final_price) OVER w OR final_currency IS DISTINCT FROM lag(final_currency) OVER w AS begins
    FROM observed WINDOW w AS (PARTITION BY protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, channel ORDER BY created_at)),
periods AS (
    SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, channel ORDER BY created_at) AS period FROM compared),
grouped AS (
    SELECT protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, channel, period, min(created_at) AS valid_from, min(final_price) AS final_price, min(final_currency) AS final_currency, count(*) AS observations
    FROM periods GROUP BY ALL)
SELECT protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, channel, valid_from, lead(valid_from) OVER (PARTITION BY protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, channel ORDER BY valid_from) AS valid_to, final_price, final_currency, observations
FROM grouped
