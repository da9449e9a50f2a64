-- Intraday price of every zone and delivery hour from all trades, copies counted once.
WITH t AS (
    SELECT DISTINCT ON (trade_id) * FROM intraday_trades
    WHERE NOT isnan(price_eur_mwh) AND volume_mwh > 0 AND NOT isnan(volume_mwh)
)
SELECT delivery_start, zone, count(*) AS trades, sum(volume_mwh) AS volume_mwh,
    sum(price_eur_mwh * volume_mwh) / sum(volume_mwh) AS vwap,
    arg_max(price_eur_mwh, (traded_at, trade_id)) AS last_price
FROM t GROUP BY ALL
