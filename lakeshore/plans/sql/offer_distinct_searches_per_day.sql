-- Rows and distinct search keys per day folder and competitor.
WITH s AS (SELECT make_date(year, month, day) AS folder_date, competitor, protection, competitor, broker, mapped_scrs, mapped_fmod, mapped_crs, length_of_rent, pickup_date_time, pickup_station, return_date_time, return_station, tariff_type, payment_type, customer_no, mapped_mileage, point_of_sales, original_vehicle_category, original_crs, original_mileage, CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END AS channel,
                  count(*) AS n
           FROM offers GROUP BY ALL)
SELECT folder_date, competitor, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS searches FROM s GROUP BY folder_date, competitor
