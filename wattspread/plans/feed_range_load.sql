-- Per fetch request with a valid range: the first-arriving price of each period of its zone in the range.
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
SELECT r.request_id, v.ts AS "timestamp", v.zone, v.price AS price_eur_mwh
FROM fetch_requests r JOIN v ON v.zone = r.zone AND v.k = 1 AND v.ts >= r.range_start AND v.ts < r.range_end
