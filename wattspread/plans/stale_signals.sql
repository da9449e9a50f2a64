-- Signals that differ between the stored prices and the stored prices with what landed late.
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN CAST(try_strptime(replace(replace("timestamp", ' ', 'T'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                  AS TIMESTAMP) END AS ts
    FROM price_feed
),
firsts AS (
    SELECT DISTINCT ON (ts, zone) ts, zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM f WHERE zone IS NOT NULL AND ts IS NOT NULL ORDER BY ts, zone, landed_at, batch_id, line_no
),
p AS (
    SELECT h.history, "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices, (VALUES ('old'), ('new')) h(history)
    UNION ALL
    SELECT 'new', ts, zone, price FROM firsts
    WHERE NOT EXISTS (FROM prices q WHERE q."timestamp" = ts AND q.zone = firsts.zone)
),
used AS (SELECT * FROM p WHERE zone IN (SELECT zone_a FROM spread_pairs UNION SELECT zone_b FROM spread_pairs)),
zones AS (SELECT DISTINCT history, zone FROM used),
pairs AS (
    SELECT a.history, spread_pair, zone_a, zone_b
    FROM spread_pairs JOIN zones a ON a.zone = zone_a JOIN zones b ON b.zone = zone_b AND b.history = a.history
),
spine AS (SELECT DISTINCT history, "timestamp" FROM used),
spreads AS (
    SELECT s.history, s."timestamp", spread_pair, a.price - b.price AS spread
    FROM spine s JOIN pairs c ON c.history = s.history
    LEFT JOIN used a ON a.history = s.history AND a."timestamp" = s."timestamp" AND a.zone = zone_a
    LEFT JOIN used b ON b.history = s.history AND b."timestamp" = s."timestamp" AND b.zone = zone_b
),
flagged AS (
    SELECT *, coalesce(abs(spread) > 20 AND count(spread) OVER w >= 6
        AND abs((spread - avg(spread) OVER w) / nullif(stddev_samp(spread) OVER w, 0)) > 2, FALSE) AS candidate
    FROM spreads WINDOW w AS (PARTITION BY history, spread_pair ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT o."timestamp", o.spread_pair, o.spread AS old_spread, n.spread AS new_spread,
    o.candidate AS old_candidate, n.candidate AS new_candidate
FROM flagged o JOIN flagged n ON n."timestamp" = o."timestamp" AND n.spread_pair = o.spread_pair
WHERE o.history = 'old' AND n.history = 'new' AND (o.spread IS DISTINCT FROM n.spread OR o.candidate <> n.candidate)
