-- Per spine timestamp: zones priced, highest minus lowest price, its 24-row rolling statistics.
WITH zones AS (
    SELECT zone FROM (SELECT zone_a AS zone FROM spread_pairs UNION SELECT zone_b FROM spread_pairs)
    WHERE zone IN (SELECT zone FROM prices)
),
p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices WHERE zone IN (SELECT zone FROM zones)
),
d AS (
    SELECT "timestamp", CAST(count(price) AS INTEGER) AS zones_priced, max(price) - min(price) AS divergence
    FROM p GROUP BY "timestamp"
),
st AS (
    SELECT *,
        CASE WHEN count(divergence) OVER w >= 6 THEN avg(divergence) OVER w END AS divergence_roll_mean,
        CASE WHEN count(divergence) OVER w >= 6 THEN stddev_samp(divergence) OVER w END AS divergence_roll_std
    FROM d WINDOW w AS (ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT "timestamp", zones_priced, divergence, divergence_roll_mean, divergence_roll_std,
    (divergence - divergence_roll_mean) / NULLIF(divergence_roll_std, 0) AS divergence_z
FROM st
