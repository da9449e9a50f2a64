-- Per pair: the latest timestamp at or before the newest stored price with both prices present.
WITH clock AS (SELECT max("timestamp") AS as_of FROM prices),
s AS (
    SELECT sp.spread_pair, sp.zone_a, sp.zone_b, a."timestamp", a.price_eur_mwh AS price_a, b.price_eur_mwh AS price_b,
        row_number() OVER (PARTITION BY sp.spread_pair ORDER BY a."timestamp" DESC) AS k
    FROM spread_pairs sp
    JOIN prices a ON a.zone = sp.zone_a AND a.price_eur_mwh IS NOT NULL AND NOT isnan(a.price_eur_mwh)
    JOIN prices b ON b.zone = sp.zone_b AND b."timestamp" = a."timestamp"
         AND b.price_eur_mwh IS NOT NULL AND NOT isnan(b.price_eur_mwh)
    WHERE a."timestamp" <= (SELECT as_of FROM clock)
)
SELECT spread_pair, "timestamp", price_a, price_b, price_a - price_b AS spread_value,
    CASE WHEN price_a - price_b > 0 THEN 'Buy ' || zone_b || ', Sell ' || zone_a
         WHEN price_a - price_b < 0 THEN 'Buy ' || zone_a || ', Sell ' || zone_b
         ELSE 'No directional edge' END AS trade_direction
FROM s WHERE k = 1
