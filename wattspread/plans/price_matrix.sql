-- One row per timestamp of the five default zones, one price column per zone.
WITH p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices WHERE zone IN ('DE_LU', 'FR', 'NL', 'BE', 'NO_2')
)
SELECT "timestamp",
    max(price) FILTER (WHERE zone = 'DE_LU') AS "DE_LU", max(price) FILTER (WHERE zone = 'FR') AS "FR",
    max(price) FILTER (WHERE zone = 'NL') AS "NL", max(price) FILTER (WHERE zone = 'BE') AS "BE",
    max(price) FILTER (WHERE zone = 'NO_2') AS "NO_2"
FROM p GROUP BY "timestamp"
