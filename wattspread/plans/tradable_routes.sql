-- Per large spread: free capacity of the direct border and of the best route (without the route's zones, which may tie).
WITH RECURSIVE p AS (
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
borders AS (
    SELECT "timestamp" AS hour, from_zone, to_zone, capacity_mw - flow_mw AS free_mw FROM flows WHERE capacity_mw - flow_mw > 0
),
starts AS (SELECT DISTINCT hour, cheap_zone FROM large),
reached AS (
    SELECT s.hour, cheap_zone, to_zone AS zone, free_mw AS mw
    FROM starts s JOIN borders b ON b.hour = s.hour AND from_zone = cheap_zone
    UNION
    SELECT r.hour, cheap_zone, to_zone, least(mw, free_mw)
    FROM reached r JOIN borders b ON b.hour = r.hour AND from_zone = r.zone
),
best AS (SELECT hour, cheap_zone, zone, max(mw) AS mw FROM reached GROUP BY ALL)
SELECT l."timestamp", spread_pair, spread_value, l.cheap_zone, dear_zone,
    coalesce(free_mw, 0) AS direct_mw, coalesce(mw, 0) AS route_mw
FROM large l
LEFT JOIN borders b ON b.hour = l.hour AND from_zone = l.cheap_zone AND to_zone = dear_zone
LEFT JOIN best ON best.hour = l.hour AND best.cheap_zone = l.cheap_zone AND best.zone = dear_zone
