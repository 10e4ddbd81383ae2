-- base: quotes_base
, assets AS (
  SELECT DISTINCT symbol, 'stock' AS asset_class FROM listings
  UNION SELECT coin_id, 'crypto' FROM top_coins)
SELECT a.symbol, a.asset_class, t.trade_date AS quote_date
FROM assets a
JOIN (SELECT DISTINCT market, trade_date FROM trading_days) t ON t.market = a.asset_class
WHERE t.trade_date BETWEEN DATE '2022-01-03' AND DATE '2023-06-30'
  AND NOT EXISTS (SELECT 1 FROM quote_history q
                  WHERE q.symbol = a.symbol AND q.asset_class = a.asset_class AND q.quote_date = t.trade_date)
