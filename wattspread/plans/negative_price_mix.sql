-- Per zone and production type: mean generation in hours with a negative price and in the others.
WITH p AS (
    SELECT "timestamp", zone, price_eur_mwh AS price FROM prices WHERE NOT isnan(price_eur_mwh)
),
h AS (SELECT date_trunc('hour', "timestamp") AS hour, zone, min(price) < 0 AS negative FROM p GROUP BY ALL),
g AS (SELECT DISTINCT ON ("timestamp", zone, production_type) * FROM generation_mix)
SELECT g.zone, production_type,
    count(*) FILTER (negative) AS negative_hours, count(*) FILTER (NOT negative) AS normal_hours,
    avg(generation_mw) FILTER (negative) AS negative_mw, avg(generation_mw) FILTER (NOT negative) AS normal_mw,
    avg(generation_mw) FILTER (negative) - avg(generation_mw) FILTER (NOT negative) AS change_mw
FROM g JOIN h ON h.hour = g."timestamp" AND h.zone = g.zone
WHERE generation_mw IS NOT NULL
GROUP BY g.zone, production_type HAVING count(*) FILTER (negative) > 0
