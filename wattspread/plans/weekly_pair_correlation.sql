-- Per pair and Monday-to-Sunday week (labelled by its Sunday): count, price correlation, mean spread.
WITH s AS (
    SELECT sp.spread_pair, a."timestamp", a.price_eur_mwh AS price_a, b.price_eur_mwh AS price_b
    FROM spread_pairs sp
    JOIN prices a ON a.zone = sp.zone_a AND a.price_eur_mwh IS NOT NULL AND NOT isnan(a.price_eur_mwh)
    JOIN prices b ON b.zone = sp.zone_b AND b."timestamp" = a."timestamp"
         AND b.price_eur_mwh IS NOT NULL AND NOT isnan(b.price_eur_mwh)
)
SELECT spread_pair, CAST(date_trunc('week', "timestamp") + INTERVAL 6 DAYS AS DATE) AS week_ending,
    count(*) AS rows, corr(price_a, price_b) AS price_correlation, avg(price_a - price_b) AS avg_spread
FROM s GROUP BY 1, 2
