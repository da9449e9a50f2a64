-- Spreads between zones sharing a country code, at every timestamp both have a non-NULL price.
WITH z AS (SELECT zone, country_code FROM bidding_zones WHERE country_code IS NOT NULL),
pairs AS (
    SELECT a.country_code, a.zone AS zone_a, b.zone AS zone_b
    FROM z a JOIN z b ON a.country_code = b.country_code AND a.zone < b.zone
),
p AS (
    SELECT "timestamp", zone, price_eur_mwh AS price FROM prices
    WHERE price_eur_mwh IS NOT NULL AND NOT isnan(price_eur_mwh)
)
SELECT pairs.country_code, pa."timestamp", pairs.zone_a, pairs.zone_b, pa.price - pb.price AS spread
FROM pairs JOIN p pa ON pa.zone = pairs.zone_a JOIN p pb ON pb.zone = pairs.zone_b AND pb."timestamp" = pa."timestamp"
