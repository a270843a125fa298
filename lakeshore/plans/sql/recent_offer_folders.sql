-- Offer rows of the 16 day folders ending 2026-11-30.
SELECT * FROM offers WHERE make_date(year, month, day) BETWEEN DATE '2026-11-15' AND DATE '2026-11-30'
