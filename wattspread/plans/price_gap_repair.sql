-- Per hole in a zone's stored series: missing periods, those the feed holds, and the range still to be requested.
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
g AS (
    SELECT "timestamp", zone, lead("timestamp") OVER (PARTITION BY zone ORDER BY "timestamp") - "timestamp" AS gap FROM prices
),
s AS (
    SELECT *, least(min(gap) OVER (PARTITION BY zone ORDER BY "timestamp"
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), INTERVAL 1 HOUR) AS step
    FROM g
),
m AS (
    SELECT zone, "timestamp" + step AS gap_start, step,
        unnest(range("timestamp" + step, "timestamp" + gap, step)) AS period
    FROM s WHERE gap > step
)
SELECT m.zone, gap_start, count(*) AS missing, count(ts) AS found,
    min(period) FILTER (ts IS NULL) AS request_start, max(period + step) FILTER (ts IS NULL) AS request_end
FROM m LEFT JOIN firsts ON ts = period AND firsts.zone = m.zone
GROUP BY m.zone, gap_start
