-- The 20 latest timestamps of DE_LU or FR, oldest first, with both prices and DE_LU minus FR.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices WHERE zone IN ('DE_LU', 'FR')
),
w AS (
    SELECT "timestamp", max(price) FILTER (WHERE zone = 'DE_LU') AS "DE_LU",
        max(price) FILTER (WHERE zone = 'FR') AS "FR"
    FROM p GROUP BY "timestamp" ORDER BY "timestamp" DESC LIMIT 20
)
SELECT "timestamp", "DE_LU", "FR", "DE_LU" - "FR" AS "DE_LU_minus_FR" FROM w ORDER BY "timestamp"
