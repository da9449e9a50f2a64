-- Spreads above 20 in size whose flow direction (cheap zone to expensive zone) is at least 95% utilised.
WITH f AS (SELECT DISTINCT * FROM border_flows),
l AS (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", from_zone, to_zone ORDER BY flow_id DESC) AS k FROM f
),
u AS (SELECT "timestamp" AS hour, from_zone, to_zone, flow_mw / NULLIF(capacity_mw, 0) AS util FROM l WHERE k = 1),
s AS (
    SELECT a."timestamp", sp.spread_pair, sp.zone_a, sp.zone_b, a.price_eur_mwh - b.price_eur_mwh AS spread_value
    FROM spread_pairs sp
    JOIN prices a ON a.zone = sp.zone_a AND a.price_eur_mwh IS NOT NULL AND NOT isnan(a.price_eur_mwh)
    JOIN prices b ON b.zone = sp.zone_b AND b."timestamp" = a."timestamp"
         AND b.price_eur_mwh IS NOT NULL AND NOT isnan(b.price_eur_mwh)
),
j AS (
    SELECT s.*, ab.util AS util_a_to_b, ba.util AS util_b_to_a, ab.hour IS NOT NULL OR ba.hour IS NOT NULL AS has_flow
    FROM s
    LEFT JOIN u ab ON ab.hour = date_trunc('hour', s."timestamp") AND ab.from_zone = s.zone_a AND ab.to_zone = s.zone_b
    LEFT JOIN u ba ON ba.hour = date_trunc('hour', s."timestamp") AND ba.from_zone = s.zone_b AND ba.to_zone = s.zone_a
)
SELECT "timestamp", spread_pair, spread_value,
    CASE WHEN spread_value > 0 THEN zone_b || ' -> ' || zone_a ELSE zone_a || ' -> ' || zone_b END AS flow_direction,
    CASE WHEN spread_value > 0 THEN util_b_to_a ELSE util_a_to_b END AS utilisation
FROM j
WHERE has_flow AND abs(spread_value) > 20 AND (CASE WHEN spread_value > 0 THEN util_b_to_a ELSE util_a_to_b END) >= 0.95
