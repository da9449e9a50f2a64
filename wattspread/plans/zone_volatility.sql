-- Per spine timestamp and signal zone: the zone's price and its 24-row rolling sample deviation.
WITH zones AS (
    SELECT zone FROM (SELECT zone_a AS zone FROM spread_pairs UNION SELECT zone_b FROM spread_pairs)
    WHERE zone IN (SELECT zone FROM prices)
),
p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices WHERE zone IN (SELECT zone FROM zones)
),
spine AS (SELECT DISTINCT "timestamp" FROM p),
grid AS (
    SELECT s."timestamp", z.zone, p.price
    FROM spine s CROSS JOIN zones z LEFT JOIN p ON p."timestamp" = s."timestamp" AND p.zone = z.zone
)
SELECT "timestamp", zone, price,
    CASE WHEN count(price) OVER w >= 6 THEN stddev_samp(price) OVER w END AS rolling_vol
FROM grid WINDOW w AS (PARTITION BY zone ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
