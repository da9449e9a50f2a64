-- Per hour and directed border: the latest published flow and capacity, and flow over capacity.
WITH f AS (SELECT DISTINCT * FROM border_flows),
l AS (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", from_zone, to_zone ORDER BY flow_id DESC) AS k FROM f
)
SELECT "timestamp", from_zone, to_zone, flow_mw, capacity_mw, flow_mw / NULLIF(capacity_mw, 0) AS utilisation
FROM l WHERE k = 1
