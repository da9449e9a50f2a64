-- Every pair and timestamp with both prices present and |price(zone_a) - price(zone_b)| > 20.
SELECT a."timestamp", sp.spread_pair, a.price_eur_mwh - b.price_eur_mwh AS spread_value,
    CASE WHEN a.price_eur_mwh - b.price_eur_mwh > 0 THEN 'Buy ' || sp.zone_b || ', Sell ' || sp.zone_a
         ELSE 'Buy ' || sp.zone_a || ', Sell ' || sp.zone_b END AS trade_direction
FROM spread_pairs sp
JOIN prices a ON a.zone = sp.zone_a
JOIN prices b ON b.zone = sp.zone_b AND b."timestamp" = a."timestamp"
WHERE abs(a.price_eur_mwh - b.price_eur_mwh) > 20
