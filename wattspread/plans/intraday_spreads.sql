-- Per pair and delivery hour: intraday spread, day-ahead spread and the change between them.
WITH p AS (
    SELECT "timestamp", zone, price_eur_mwh AS price FROM prices WHERE NOT isnan(price_eur_mwh)
),
t AS (
    SELECT DISTINCT ON (trade_id) * FROM intraday_trades
    WHERE NOT isnan(price_eur_mwh) AND volume_mwh > 0 AND NOT isnan(volume_mwh)
),
i AS (
    SELECT delivery_start, zone, sum(price_eur_mwh * volume_mwh) / sum(volume_mwh) AS price FROM t GROUP BY ALL
),
d AS (
    SELECT i.delivery_start, i.zone, i.price, avg(p.price) AS day_ahead
    FROM i LEFT JOIN p ON p.zone = i.zone AND p."timestamp" >= delivery_start AND p."timestamp" < delivery_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT a.delivery_start, spread_pair, a.price - b.price AS intraday_spread, a.day_ahead - b.day_ahead AS day_ahead_spread,
    (a.price - b.price) - (a.day_ahead - b.day_ahead) AS spread_change
FROM spread_pairs JOIN d a ON a.zone = zone_a JOIN d b ON b.zone = zone_b AND b.delivery_start = a.delivery_start
