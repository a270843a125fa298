-- Final price and currency of every offer row.
SELECT converted_price, original_price, converted_currency, original_currency,
       TRY_CAST(CASE WHEN converted_price IS NULL OR converted_price = 0 THEN original_price ELSE converted_price END AS DECIMAL(10,2)) AS final_price,
       COALESCE(converted_currency, original_currency) AS final_currency
FROM offers
