-- Per monthly backfill chunk: periods the feed holds for it, those no earlier chunk nor the history has, and its status.
WITH RECURSIVE chunks(request_id, zone, chunk_no, chunk_start, chunk_end, range_end) AS (
    SELECT request_id, zone, 1, range_start,
        least(range_end, CAST(timezone('Europe/Brussels',
            timezone('Europe/Brussels', CAST(range_start AS TIMESTAMPTZ)) + INTERVAL 1 MONTH) AS TIMESTAMP)),
        range_end
    FROM fetch_requests
    WHERE kind = 'backfill' AND range_start < range_end
    UNION ALL
    SELECT request_id, zone, chunk_no + 1, chunk_end,
        least(range_end, CAST(timezone('Europe/Brussels',
            timezone('Europe/Brussels', CAST(chunk_end AS TIMESTAMPTZ)) + INTERVAL 1 MONTH) AS TIMESTAMP)),
        range_end
    FROM chunks
    WHERE chunk_end < range_end
),
f AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN CAST(try_strptime(replace(replace("timestamp", ' ', 'T'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                  AS TIMESTAMP) END AS ts
    FROM price_feed
),
k AS (SELECT DISTINCT ts, zone FROM f WHERE zone IS NOT NULL AND ts IS NOT NULL),
held AS (
    SELECT c.*, k.ts,
        k.ts IS NOT NULL AND (k.ts, k.zone) NOT IN (SELECT ("timestamp", zone) FROM prices)
            AND c.request_id = min(c.request_id) OVER (PARTITION BY k.ts, k.zone) AS is_new
    FROM chunks c LEFT JOIN k ON k.zone = c.zone AND k.ts >= c.chunk_start AND k.ts < c.chunk_end
)
SELECT request_id, zone, CAST(chunk_no AS INTEGER) AS chunk_no, chunk_start, chunk_end, count(ts) AS rows,
    count(*) FILTER (is_new) AS rows_inserted, CASE WHEN count(ts) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM held GROUP BY ALL
