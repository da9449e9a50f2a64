-- Monthly chunks of each backfill request: add one Europe/Brussels calendar month to the local start,
-- clip at range_end, and start the next chunk where the previous one ended.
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
)
SELECT request_id, zone, CAST(chunk_no AS INTEGER) AS chunk_no, chunk_start, chunk_end FROM chunks
