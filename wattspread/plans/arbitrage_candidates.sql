-- Rows where a spread is both large (|spread| > 20) and unusual (|z| > 2), with persistence and direction.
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
)
SELECT "timestamp", spread_pair, spread_value, z_score, persistent, trade_direction FROM sig WHERE arb_candidate
