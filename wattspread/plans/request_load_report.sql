-- Per fetch request: distinct valid feed periods of its zone in [range_start, range_end), and a status.
WITH f AS (
    SELECT zone,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN CAST(try_strptime(replace(replace("timestamp", ' ', 'T'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                  AS TIMESTAMP) END AS ts
    FROM price_feed
),
keys AS (SELECT DISTINCT ts, zone FROM f WHERE zone IS NOT NULL AND ts IS NOT NULL),
n AS (
    SELECT r.request_id, count(*) AS n FROM fetch_requests r
    JOIN keys k ON k.zone = r.zone AND k.ts >= r.range_start AND k.ts < r.range_end
    GROUP BY r.request_id
)
SELECT r.request_id, r.zone, r.kind, r.range_start, r.range_end,
    CASE WHEN r.range_end IS NULL OR r.range_start >= r.range_end THEN 0 ELSE coalesce(n.n, 0) END AS rows,
    CASE WHEN r.range_end IS NULL OR r.range_start >= r.range_end THEN 'invalid'
         WHEN coalesce(n.n, 0) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM fetch_requests r LEFT JOIN n USING (request_id)
