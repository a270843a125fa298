-- Calendar labels of shop, pickup and return times, as of 2026-11-30.
SELECT shop_date_time, pickup_date_time, return_date_time,
       CAST(year(shop_date_time) AS VARCHAR) || '_' || CAST(weekofyear(shop_date_time) AS VARCHAR) AS shop_week,
       CAST(strftime(shop_date_time, '%Y%m%d') AS INTEGER) AS shop_date_id,
       CAST(DATE '2026-11-30' - CAST(shop_date_time AS DATE) AS INTEGER) AS days_since_shop,
       strftime(pickup_date_time, '%Y-%m-%d') AS pickup_date,
       CAST(date_trunc('week', pickup_date_time) AS TIMESTAMP) AS pickup_week_start,
       CAST(year(pickup_date_time) AS VARCHAR) || '_' || CAST(weekofyear(pickup_date_time) AS VARCHAR) AS pickup_week,
       strftime(pickup_date_time, '%Y_%m') AS pickup_month,
       dayname(pickup_date_time) AS pickup_weekday,
       CAST(strftime(pickup_date_time, '%Y%m%d') AS INTEGER) AS pickup_date_id,
       CAST(strftime(return_date_time, '%Y%m%d') AS INTEGER) AS return_date_id
FROM offers
