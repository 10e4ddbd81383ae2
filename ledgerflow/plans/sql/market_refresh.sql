-- base: quotes_base
, assets AS (
  SELECT symbol, 'stock' AS asset_class, name, market_cap FROM listings
  UNION ALL SELECT coin_id, 'crypto', name, market_cap FROM top_coins),
last_quotes AS (
  SELECT symbol, asset_class, max(quote_date) AS last_date, arg_max(close, quote_date) AS last_close
  FROM gold GROUP BY symbol, asset_class),
gaps AS (
  SELECT a.symbol, a.asset_class, count(*) AS missing_days
  FROM (SELECT DISTINCT symbol, asset_class FROM assets) a
  JOIN (SELECT DISTINCT market, trade_date FROM trading_days) t ON t.market = a.asset_class
  WHERE t.trade_date BETWEEN DATE '2022-01-03' AND DATE '2023-06-30'
    AND NOT EXISTS (SELECT 1 FROM quote_history q
                    WHERE q.symbol = a.symbol AND q.asset_class = a.asset_class AND q.quote_date = t.trade_date)
  GROUP BY a.symbol, a.asset_class)
SELECT symbol, asset_class, name, market_cap, last_date, last_close, coalesce(missing_days, 0) AS missing_days
FROM assets LEFT JOIN last_quotes USING (symbol, asset_class) LEFT JOIN gaps USING (symbol, asset_class)
