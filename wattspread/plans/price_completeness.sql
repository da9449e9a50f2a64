-- Per zone and UTC date: row counts, first and last time, smallest and largest step within the date.
WITH p AS (
    SELECT "timestamp", zone, CAST("timestamp" AS DATE) AS date,
        CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices
),
s AS (
    SELECT *, epoch_us("timestamp" - lag("timestamp") OVER (PARTITION BY zone, date ORDER BY "timestamp")) / 60e6
        AS step
    FROM p
)
SELECT zone, date, count(*) AS rows, count(price) AS priced_rows, count(*) FILTER (WHERE price < 0) AS negative_rows,
    min("timestamp") AS first_ts, max("timestamp") AS last_ts,
    min(step) AS min_step_minutes, max(step) AS max_step_minutes
FROM s GROUP BY zone, date
