-- Rule-based labels of every offer row.
SELECT competitor, protection, shop_detail, mapped_crs, pickup_station, return_station,
       CASE WHEN substr(shop_detail, 6, 3) = 'GDS' THEN 'GDS' ELSE 'No GDS' END AS channel,
       CASE WHEN competitor <> 'Orbis' THEN 'Competitors' WHEN CASE WHEN regexp_matches(trim(protection), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(protection) AS INTEGER) END = 1 THEN 'Inclusive' ELSE 'Exclusive' END AS protection_own,
       CASE WHEN competitor = 'Orbis' THEN 'Orbis' WHEN CASE WHEN regexp_matches(trim(protection), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(protection) AS INTEGER) END = 1 THEN 'Inclusive' ELSE 'Exclusive' END AS protection_competitors,
       CASE WHEN mapped_crs LIKE '%E' THEN 'E' WHEN substr(mapped_crs, 4, 1) = 'H' THEN 'H' WHEN mapped_crs IN ('CCCC','FCCC','PCCC','CDHC','SFAC','SPAC','LFAC','XFAC') THEN 'O' WHEN substr(mapped_crs, 4, 1) = 'C' THEN 'E' ELSE 'O' END AS powertrain,
       CASE WHEN CASE WHEN regexp_matches(trim(pickup_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(pickup_station) AS INTEGER) END = CASE WHEN regexp_matches(trim(return_station), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(return_station) AS INTEGER) END THEN 'N' ELSE 'Y' END AS one_way
FROM offers
