-- Per price spike and production type of its zone: generation in that hour against the mean of the 24 hours before.
WITH spikes AS (
    WITH zones AS (
        SELECT zone FROM (SELECT zone_a AS zone FROM spread_pairs UNION SELECT zone_b FROM spread_pairs)
        WHERE zone IN (SELECT zone FROM prices)
    ),
    p AS (
        SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
        FROM prices WHERE zone IN (SELECT zone FROM zones)
    ),
    spine AS (SELECT DISTINCT "timestamp" FROM p),
    grid AS (
        SELECT s."timestamp", z.zone, p.price
        FROM spine s CROSS JOIN zones z LEFT JOIN p ON p."timestamp" = s."timestamp" AND p.zone = z.zone
    ),
    m AS (
        SELECT *, CASE WHEN count(price) OVER w >= 6 THEN avg(price) OVER w END AS roll_mean
        FROM grid WINDOW w AS (PARTITION BY zone ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
    )
    SELECT "timestamp", zone, price, roll_mean FROM m WHERE price > 1.5 * roll_mean
),
g AS (SELECT DISTINCT ON ("timestamp", zone, production_type) * FROM generation_mix),
runs AS (
    SELECT *, avg(generation_mw) OVER (PARTITION BY zone, production_type ORDER BY "timestamp"
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS usual_mw
    FROM g
)
SELECT s."timestamp", s.zone, production_type, s.price, generation_mw, usual_mw, generation_mw - usual_mw AS change_mw
FROM spikes s JOIN runs ON runs.zone = s.zone AND runs."timestamp" = date_trunc('hour', s."timestamp")
