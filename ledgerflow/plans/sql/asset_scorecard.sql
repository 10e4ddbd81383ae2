-- base: quotes_base
, latest AS (
  SELECT symbol, asset_class, max(quote_date) AS last_date, arg_max(close, quote_date) AS last_close
  FROM gold GROUP BY symbol, asset_class),
listed AS (
  SELECT DISTINCT symbol, 'stock' AS asset_class, name, market_cap FROM latest_screen
  UNION ALL
  SELECT DISTINCT coin_id, 'crypto', name, market_cap FROM coin_markets
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM coin_markets)),
figures AS (
  SELECT symbol, asset_class, last_date, last_close,
         last_close / arg_max(close, quote_date) FILTER (WHERE quote_date <= last_date - 30) - 1 AS return_30d,
         last_close / arg_max(close, quote_date) FILTER (WHERE quote_date <= last_date - 91) - 1 AS return_91d,
         last_close / arg_max(close, quote_date) FILTER (WHERE quote_date <= last_date - 365) - 1 AS return_365d,
         max(high) FILTER (WHERE quote_date > last_date - 365) AS high_1y,
         min(low) FILTER (WHERE quote_date > last_date - 365) AS low_1y,
         avg(volume) FILTER (WHERE quote_date > last_date - 365) AS mean_volume_1y
  FROM gold JOIN latest USING (symbol, asset_class)
  GROUP BY symbol, asset_class, last_date, last_close)
SELECT symbol, asset_class, name, market_cap, last_date, last_close, return_30d, return_91d, return_365d, high_1y, low_1y,
       mean_volume_1y
FROM figures LEFT JOIN listed USING (symbol, asset_class)
