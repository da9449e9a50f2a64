-- Feed rows that cannot become price rows, one per (batch_id, line_no), with the reason.
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN CAST(try_strptime(replace(replace("timestamp", ' ', 'T'), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                  AS TIMESTAMP) END AS ts
    FROM price_feed
)
SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, zone, "timestamp" AS timestamp_text,
    CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price_eur_mwh,
    CASE WHEN zone IS NULL THEN 'missing_zone' WHEN "timestamp" IS NULL THEN 'missing_timestamp'
         ELSE 'bad_timestamp' END AS reason
FROM f WHERE zone IS NULL OR ts IS NULL
