-- Per pair, weekday and hour: usual spread and the weeks in which either zone was much dearer.
WITH p AS (
    SELECT "timestamp", zone, price_eur_mwh AS price FROM prices WHERE NOT isnan(price_eur_mwh)
),
s AS (
    SELECT spread_pair, a.price - b.price AS spread, a."timestamp" AS ts, date_trunc('week', a."timestamp") AS week
    FROM spread_pairs JOIN p a ON a.zone = zone_a JOIN p b ON b.zone = zone_b AND b."timestamp" = a."timestamp"
)
SELECT spread_pair, isodow(ts) AS weekday, hour(ts) AS hour, count(*) AS periods, avg(spread) AS avg_spread,
    count(DISTINCT week) AS weeks,
    count(DISTINCT week) FILTER (spread > 20) AS weeks_a_dear,
    count(DISTINCT week) FILTER (spread < -20) AS weeks_b_dear
FROM s GROUP BY spread_pair, isodow(ts), hour(ts)
