-- Stored prices of the pair zones from 48 hours before the newest stored price onward.
SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price_eur_mwh
FROM prices
WHERE zone IN (SELECT zone_a FROM spread_pairs UNION SELECT zone_b FROM spread_pairs)
  AND "timestamp" >= (SELECT max("timestamp") FROM prices) - INTERVAL 48 HOURS
