-- base: quotes_base
, bounds AS (SELECT symbol, asset_class, min(quote_date) AS first_date, max(quote_date) AS last_date
             FROM clean GROUP BY symbol, asset_class),
inner_days AS (
  SELECT b.symbol, b.asset_class, t.trade_date,
         c.quote_date IS NOT NULL AS present,
         row_number() OVER (PARTITION BY b.symbol, b.asset_class ORDER BY t.trade_date) AS pos
  FROM bounds b
  JOIN (SELECT DISTINCT market, trade_date FROM trading_days) t ON t.market = b.asset_class AND t.trade_date > b.first_date AND t.trade_date < b.last_date
  LEFT JOIN clean c ON c.symbol = b.symbol AND c.asset_class = b.asset_class AND c.quote_date = t.trade_date),
missing AS (
  SELECT *, pos - row_number() OVER (PARTITION BY symbol, asset_class ORDER BY trade_date) AS grp
  FROM inner_days WHERE NOT present)
SELECT symbol, asset_class, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
       CAST(count(*) AS INT) AS missing_days
FROM missing GROUP BY symbol, asset_class, grp
