-- First arrivals of listed zones in the two hours before the latest 'recent' request, not stored yet.
WITH clock AS (SELECT max(requested_at) AS as_of FROM fetch_requests WHERE kind = 'recent'),
f AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN CAST(try_strptime(replace(replace("timestamp", ' ', 'T'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                  AS TIMESTAMP) END AS ts
    FROM price_feed
),
v AS (
    SELECT ts, zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price,
        row_number() OVER (PARTITION BY ts, zone ORDER BY landed_at, batch_id, line_no) AS k
    FROM f, clock
    WHERE zone IS NOT NULL AND ts IS NOT NULL AND zone IN (SELECT zone FROM bidding_zones)
      AND ts >= as_of - INTERVAL 2 HOURS AND ts < as_of
)
SELECT ts AS "timestamp", zone, price AS price_eur_mwh FROM v
WHERE k = 1 AND NOT EXISTS (SELECT 1 FROM prices p WHERE p."timestamp" = v.ts AND p.zone = v.zone)
