-- First arrivals of valid feed rows inside a backfill request range of their zone, not stored yet.
-- The monthly chunks tile each range, so a row is in some chunk exactly when it is in the range.
WITH f AS (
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
    FROM f WHERE zone IS NOT NULL AND ts IS NOT NULL
)
SELECT ts AS "timestamp", zone, price AS price_eur_mwh FROM v
WHERE k = 1
  AND EXISTS (SELECT 1 FROM fetch_requests r WHERE r.kind = 'backfill' AND r.zone = v.zone
              AND r.range_start < r.range_end AND v.ts >= r.range_start AND v.ts < r.range_end)
  AND NOT EXISTS (SELECT 1 FROM prices p WHERE p."timestamp" = v.ts AND p.zone = v.zone)
