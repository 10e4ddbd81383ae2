-- base: quotes_base
, days AS (
  SELECT asset_class, quote_date, count(*) AS assets, avg(daily_return) AS mean_return
  FROM returns WHERE daily_return IS NOT NULL
  GROUP BY asset_class, quote_date)
SELECT asset_class, quote_date, assets, mean_return,
       100 * product(1 + mean_return) OVER (PARTITION BY asset_class ORDER BY quote_date) AS index_level
FROM days
