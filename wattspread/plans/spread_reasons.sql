-- Per large spread: utilisation from the cheap to the dear zone and both zones' share of wind and solar.
WITH p AS (
    SELECT "timestamp", zone, price_eur_mwh AS price FROM prices WHERE NOT isnan(price_eur_mwh)
),
large AS (
    SELECT a."timestamp", spread_pair, a.price - b.price AS spread_value, date_trunc('hour', a."timestamp") AS hour,
        CASE WHEN a.price > b.price THEN zone_b ELSE zone_a END AS cheap_zone,
        CASE WHEN a.price > b.price THEN zone_a ELSE zone_b END AS dear_zone
    FROM spread_pairs JOIN p a ON a.zone = zone_a JOIN p b ON b.zone = zone_b AND b."timestamp" = a."timestamp"
    WHERE abs(a.price - b.price) > 20
),
flows AS (
    SELECT DISTINCT ON ("timestamp", from_zone, to_zone) *
    FROM border_flows ORDER BY "timestamp", from_zone, to_zone, flow_id DESC
),
g AS (SELECT DISTINCT ON ("timestamp", zone, production_type) * FROM generation_mix),
green AS (
    SELECT "timestamp" AS hour, zone,
        coalesce(sum(generation_mw) FILTER (production_type IN ('wind', 'solar')), 0) / nullif(sum(generation_mw), 0) AS share
    FROM g GROUP BY ALL
)
SELECT l."timestamp", spread_pair, spread_value, cheap_zone, dear_zone, flow_mw / nullif(capacity_mw, 0) AS utilisation,
    c.share AS cheap_green_share, d.share AS dear_green_share
FROM large l
LEFT JOIN flows f ON f."timestamp" = l.hour AND from_zone = cheap_zone AND to_zone = dear_zone
LEFT JOIN green c ON c.hour = l.hour AND c.zone = cheap_zone
LEFT JOIN green d ON d.hour = l.hour AND d.zone = dear_zone
