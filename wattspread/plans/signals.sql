-- The 15-column signals table: per-pair signals with market-wide columns repeated per timestamp.
WITH sig AS (
    WITH zones AS (
        SELECT zone FROM (SELECT zone_a AS zone FROM spread_pairs UNION SELECT zone_b FROM spread_pairs)
        WHERE zone IN (SELECT zone FROM prices)
    ),
    used AS (
        SELECT * FROM spread_pairs
        WHERE zone_a IN (SELECT zone FROM zones) AND zone_b IN (SELECT zone FROM zones)
    ),
    p AS (
        SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
        FROM prices WHERE zone IN (SELECT zone FROM zones)
    ),
    spine AS (SELECT DISTINCT "timestamp" FROM p),
    grid AS (
        SELECT s."timestamp", u.spread_pair, u.zone_a, u.zone_b, pa.price - pb.price AS spread
        FROM spine s CROSS JOIN used u
        LEFT JOIN p pa ON pa."timestamp" = s."timestamp" AND pa.zone = u.zone_a
        LEFT JOIN p pb ON pb."timestamp" = s."timestamp" AND pb.zone = u.zone_b
    ),
    st AS (
        SELECT *,
            CASE WHEN count(spread) OVER w >= 6 THEN avg(spread) OVER w END AS roll_mean,
            CASE WHEN count(spread) OVER w >= 6 THEN stddev_samp(spread) OVER w END AS roll_std
        FROM grid
        WINDOW w AS (PARTITION BY spread_pair ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
    ),
    z AS (SELECT *, (spread - roll_mean) / NULLIF(roll_std, 0) AS z_score FROM st),
    f AS (
        SELECT *, coalesce(abs(spread) > 20, false) AS abs_flag, coalesce(abs(z_score) > 2, false) AS z_flag
        FROM z
    ),
    c AS (SELECT *, abs_flag AND z_flag AS arb_candidate FROM f)
    SELECT "timestamp", spread_pair, spread AS spread_value, roll_mean, roll_std, z_score,
        abs_flag, z_flag, arb_candidate,
        coalesce(arb_candidate AND lag(arb_candidate) OVER (PARTITION BY spread_pair ORDER BY "timestamp"), false)
            AS persistent,
        CASE WHEN spread > 0 THEN 'Buy ' || zone_b || ', Sell ' || zone_a
             WHEN spread < 0 THEN 'Buy ' || zone_a || ', Sell ' || zone_b
             WHEN spread = 0 THEN 'No directional edge' END AS trade_direction
    FROM c
),
zones AS (
    SELECT zone FROM (SELECT zone_a AS zone FROM spread_pairs UNION SELECT zone_b FROM spread_pairs)
    WHERE zone IN (SELECT zone FROM prices)
),
p AS (
    SELECT "timestamp", zone, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price
    FROM prices WHERE zone IN (SELECT zone FROM zones)
),
d AS (
    SELECT "timestamp", max(price) - min(price) AS divergence, coalesce(bool_or(price < 0), false) AS negative
    FROM p GROUP BY "timestamp"
),
dz AS (
    SELECT *,
        CASE WHEN count(divergence) OVER w >= 6 THEN avg(divergence) OVER w END AS dm,
        CASE WHEN count(divergence) OVER w >= 6 THEN stddev_samp(divergence) OVER w END AS ds
    FROM d WINDOW w AS (ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
grid AS (
    SELECT s."timestamp", z.zone, p.price
    FROM (SELECT DISTINCT "timestamp" FROM p) s CROSS JOIN zones z
    LEFT JOIN p ON p."timestamp" = s."timestamp" AND p.zone = z.zone
),
spike AS (
    SELECT "timestamp", coalesce(bool_or(price > 1.5 * m), false) AS spike FROM (
        SELECT *, CASE WHEN count(price) OVER w >= 6 THEN avg(price) OVER w END AS m
        FROM grid WINDOW w AS (PARTITION BY zone ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
    ) GROUP BY "timestamp"
),
best AS (
    SELECT "timestamp", spread_pair, z_score FROM (
        SELECT sig."timestamp", sig.spread_pair, sig.z_score,
            row_number() OVER (PARTITION BY sig."timestamp" ORDER BY abs(sig.z_score) DESC, sp.pair_order) AS k
        FROM sig JOIN spread_pairs sp USING (spread_pair) WHERE sig.z_score IS NOT NULL
    ) WHERE k = 1
)
SELECT sig."timestamp", sig.spread_pair, sig.spread_value, sig.roll_mean, sig.roll_std, sig.z_score,
    sig.arb_candidate, sig.persistent, sig.trade_direction, dz.divergence,
    (dz.divergence - dz.dm) / NULLIF(dz.ds, 0) AS divergence_z, dz.negative AS negative_price_flag,
    spike.spike AS price_spike_flag, 'spread_' || best.spread_pair AS best_opportunity_pair,
    best.z_score AS best_opportunity_z
FROM sig JOIN dz USING ("timestamp") JOIN spike USING ("timestamp") LEFT JOIN best USING ("timestamp")
