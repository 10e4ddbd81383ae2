-- base: quotes_base
, closes AS (
  SELECT symbol, asset_class, CAST(date_trunc('month', quote_date) AS DATE) AS month, arg_max(close, quote_date) AS close
  FROM gold GROUP BY ALL),
candidates AS (
  SELECT b.symbol, b.asset_class, CAST(b.month + INTERVAL 1 MONTH AS DATE) AS month, b.close / a.close AS momentum,
         coalesce(c.close / b.close - 1, 0) AS month_return
  FROM closes b
  JOIN closes a ON a.symbol = b.symbol AND a.asset_class = b.asset_class AND a.month = b.month - INTERVAL 6 MONTH
  LEFT JOIN closes c ON c.symbol = b.symbol AND c.asset_class = b.asset_class AND c.month = b.month + INTERVAL 1 MONTH),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset_class, month ORDER BY momentum DESC, symbol)
            <= ceil(count(*) OVER (PARTITION BY asset_class, month) / 5) AS is_held
  FROM candidates JOIN (SELECT asset_class, max(month) AS last_month FROM closes GROUP BY asset_class) USING (asset_class)
  WHERE month <= last_month),
months AS (
  SELECT asset_class, month, count(*) AS candidates, count(*) FILTER (WHERE is_held) AS held,
         avg(month_return) FILTER (WHERE is_held) AS momentum_return, avg(month_return) AS market_return
  FROM ranked GROUP BY asset_class, month)
SELECT asset_class, strftime(month, '%Y-%m') AS month, candidates, held, momentum_return, market_return,
       100 * product(1 + momentum_return) OVER w AS momentum_level, 100 * product(1 + market_return) OVER w AS market_level
FROM months WINDOW w AS (PARTITION BY asset_class ORDER BY months.month)
