-- Per zone: maximal runs of consecutive rows with a negative price; length, lowest and mean price.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price,
        row_number() OVER (PARTITION BY zone ORDER BY "timestamp") AS rn
    FROM prices
),
n AS (
    SELECT *, rn - row_number() OVER (PARTITION BY zone ORDER BY "timestamp") AS run FROM p WHERE price < 0
)
SELECT zone, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS rows,
    min(price) AS min_price, avg(price) AS avg_price
FROM n GROUP BY zone, run
