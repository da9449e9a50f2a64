-- Per price row: mean peak (08:00-19:59 UTC) and off-peak prices over the zone's last 672 rows (48 values each).
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price,
        hour("timestamp") BETWEEN 8 AND 19 AS peak
    FROM prices
),
m AS (
    SELECT "timestamp", zone,
        CASE WHEN count(CASE WHEN peak THEN price END) OVER w >= 48 THEN avg(CASE WHEN peak THEN price END) OVER w END
            AS peak_mean_7d,
        CASE WHEN count(CASE WHEN NOT peak THEN price END) OVER w >= 48
             THEN avg(CASE WHEN NOT peak THEN price END) OVER w END AS offpeak_mean_7d
    FROM p WINDOW w AS (PARTITION BY zone ORDER BY "timestamp" ROWS BETWEEN 671 PRECEDING AND CURRENT ROW)
)
SELECT "timestamp", zone, peak_mean_7d, offpeak_mean_7d,
    peak_mean_7d / NULLIF(offpeak_mean_7d, 0) AS peak_offpeak_ratio,
    peak_mean_7d - offpeak_mean_7d AS peak_offpeak_spread
FROM m
