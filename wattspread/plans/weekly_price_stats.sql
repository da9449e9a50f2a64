-- Per zone and Monday-to-Sunday week (labelled by its Sunday): mean, sample deviation, change on the week before.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price FROM prices
),
w AS (
    SELECT zone, CAST(date_trunc('week', "timestamp") + INTERVAL 6 DAYS AS DATE) AS week_ending,
        count(*) AS rows, avg(price) AS weekly_mean, stddev_samp(price) AS weekly_std
    FROM p GROUP BY 1, 2
)
SELECT w.zone, w.week_ending, w.rows, w.weekly_mean, w.weekly_std, w.weekly_mean - prev.weekly_mean AS wow_change
FROM w LEFT JOIN w prev ON prev.zone = w.zone AND prev.week_ending = w.week_ending - INTERVAL 7 DAYS
