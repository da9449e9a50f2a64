-- Per price row: change over 16 zone rows; percent of the last 96 zone rows strictly below the price.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price_eur_mwh
    FROM prices
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY "timestamp") AS rn FROM p
)
SELECT a."timestamp", a.zone, a.price_eur_mwh,
    a.price_eur_mwh - lag(a.price_eur_mwh, 16) OVER (PARTITION BY a.zone ORDER BY a."timestamp") AS price_momentum_4h,
    (SELECT CASE WHEN count(b.price_eur_mwh) >= 4
                 THEN 100.0 * count(*) FILTER (WHERE b.price_eur_mwh < a.price_eur_mwh) / count(*) END
     FROM r b WHERE b.zone = a.zone AND b.rn BETWEEN a.rn - 95 AND a.rn) AS price_percentile_rank
FROM r a
