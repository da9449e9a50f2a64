-- Per zone and UTC date: extremes and range, and their means over calendar dates d-6..d.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price FROM prices
),
d AS (
    SELECT zone, CAST("timestamp" AS DATE) AS date, count(*) AS rows, min(price) AS daily_min, max(price) AS daily_max,
        max(price) - min(price) AS daily_range
    FROM p GROUP BY 1, 2
)
SELECT zone, date, rows, daily_min, daily_max, daily_range,
    avg(daily_min) OVER w AS daily_avg_min_7d, avg(daily_max) OVER w AS daily_avg_max_7d,
    avg(daily_range) OVER w AS daily_avg_range_7d
FROM d WINDOW w AS (PARTITION BY zone ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
