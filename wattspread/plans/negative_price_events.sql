-- Every stored negative price with the number of zones negative at the same timestamp.
SELECT "timestamp", zone, price_eur_mwh, count(*) OVER (PARTITION BY "timestamp") AS zones_negative
FROM prices WHERE price_eur_mwh < 0 AND NOT isnan(price_eur_mwh)
