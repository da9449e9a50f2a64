-- DE_LU and FR prices and their difference at every timestamp either zone has.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices WHERE zone IN ('DE_LU', 'FR')
),
w AS (
    SELECT "timestamp", max(price) FILTER (WHERE zone = 'DE_LU') AS price_a,
        max(price) FILTER (WHERE zone = 'FR') AS price_b
    FROM p GROUP BY "timestamp"
)
SELECT "timestamp", price_a, price_b, price_a - price_b AS spread FROM w
