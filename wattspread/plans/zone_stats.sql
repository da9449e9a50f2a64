-- The 14-column zone statistics of every price row: daily, 7-day, weekly, momentum, rank, peak ratio.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price,
        CAST("timestamp" AS DATE) AS date, hour("timestamp") BETWEEN 8 AND 19 AS peak
    FROM prices
),
d AS (
    SELECT zone, date, min(price) AS daily_min, max(price) AS daily_max, max(price) - min(price) AS daily_range
    FROM p GROUP BY 1, 2
),
d7 AS (
    SELECT *, avg(daily_min) OVER w AS daily_avg_min_7d, avg(daily_max) OVER w AS daily_avg_max_7d,
        avg(daily_range) OVER w AS daily_avg_range_7d
    FROM d WINDOW w AS (PARTITION BY zone ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
),
wk AS (
    SELECT zone, CAST(date_trunc('week', "timestamp") + INTERVAL 6 DAYS AS DATE) AS week_ending,
        avg(price) AS weekly_mean, stddev_samp(price) AS weekly_std
    FROM p GROUP BY 1, 2
),
wk2 AS (
    SELECT w.*, w.weekly_mean - prev.weekly_mean AS wow_change
    FROM wk w LEFT JOIN wk prev ON prev.zone = w.zone AND prev.week_ending = w.week_ending - INTERVAL 7 DAYS
),
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY "timestamp") AS rn FROM p),
rows AS (
    SELECT a.*,
        a.price - lag(a.price, 16) OVER (PARTITION BY a.zone ORDER BY a."timestamp") AS price_momentum_4h,
        (SELECT CASE WHEN count(b.price) >= 4 THEN 100.0 * count(*) FILTER (WHERE b.price < a.price) / count(*) END
         FROM r b WHERE b.zone = a.zone AND b.rn BETWEEN a.rn - 95 AND a.rn) AS price_percentile_rank,
        CASE WHEN count(CASE WHEN peak THEN price END) OVER w >= 48 THEN avg(CASE WHEN peak THEN price END) OVER w END
            AS pk,
        CASE WHEN count(CASE WHEN NOT peak THEN price END) OVER w >= 48
             THEN avg(CASE WHEN NOT peak THEN price END) OVER w END AS op
    FROM r a WINDOW w AS (PARTITION BY zone ORDER BY "timestamp" ROWS BETWEEN 671 PRECEDING AND CURRENT ROW)
)
SELECT rows."timestamp", rows.zone, d7.daily_min, d7.daily_max, d7.daily_range,
    d7.daily_avg_min_7d, d7.daily_avg_max_7d, d7.daily_avg_range_7d,
    wk2.weekly_mean, wk2.weekly_std, wk2.wow_change,
    rows.price_momentum_4h, rows.price_percentile_rank, rows.pk / NULLIF(rows.op, 0) AS peak_offpeak_ratio
FROM rows
LEFT JOIN d7 ON d7.zone = rows.zone AND d7.date = rows.date
LEFT JOIN wk2 ON wk2.zone = rows.zone AND wk2.week_ending = rows.date - CAST(dayofweek(rows.date) AS INTEGER)
