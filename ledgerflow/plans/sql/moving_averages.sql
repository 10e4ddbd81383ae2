-- base: quotes_base
SELECT symbol, asset_class, quote_date, close,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50
FROM gold
WINDOW w20 AS (PARTITION BY symbol, asset_class ORDER BY quote_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol, asset_class ORDER BY quote_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
