-- Keys delivered with two or more distinct prices: deliveries, first and last price, stored price.
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN CAST(try_strptime(replace(replace("timestamp", ' ', 'T'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                  AS TIMESTAMP) END AS ts
    FROM price_feed
),
v AS (
    SELECT DISTINCT ON (batch_id, line_no) ts, zone, landed_at, batch_id, line_no,
        CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM f WHERE zone IS NOT NULL AND ts IS NOT NULL
),
o AS (
    SELECT *, row_number() OVER (PARTITION BY ts, zone ORDER BY landed_at, batch_id, line_no) AS first_k,
        row_number() OVER (PARTITION BY ts, zone ORDER BY landed_at DESC, batch_id DESC, line_no DESC) AS last_k
    FROM v
),
k AS (
    SELECT ts, zone, count(*) AS deliveries, count(DISTINCT price) AS distinct_prices,
        max(CASE WHEN first_k = 1 THEN price END) AS first_price,
        max(CASE WHEN last_k = 1 THEN price END) AS last_price
    FROM o GROUP BY ts, zone HAVING count(DISTINCT price) >= 2
)
SELECT k.ts AS "timestamp", k.zone, deliveries, distinct_prices, first_price, last_price,
    p.zone IS NOT NULL AS stored, p.price_eur_mwh AS stored_price
FROM k LEFT JOIN prices p ON p."timestamp" = k.ts AND p.zone = k.zone
