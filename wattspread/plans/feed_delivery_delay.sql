-- Per zone and delivery day: periods, those over two hours late, mean and greatest delay of the first delivery.
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN CAST(try_strptime(replace(replace("timestamp", ' ', 'T'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                  AS TIMESTAMP) END AS ts
    FROM price_feed
),
k AS (
    SELECT ts, zone, (epoch_us(min(landed_at)) - epoch_us(ts)) / 60e6 AS minutes
    FROM f WHERE zone IS NOT NULL AND ts IS NOT NULL GROUP BY ts, zone
)
SELECT zone, CAST(ts AS DATE) AS date, count(*) AS periods, count(*) FILTER (minutes > 120) AS late,
    avg(minutes) AS avg_delay_minutes, max(minutes) AS max_delay_minutes
FROM k GROUP BY ALL
