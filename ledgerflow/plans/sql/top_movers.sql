-- base: quotes_base
SELECT quote_date, asset_class, 'up' AS direction, CAST(rk AS INT) AS rank, symbol, daily_return
FROM (SELECT *, row_number() OVER (PARTITION BY quote_date, asset_class ORDER BY daily_return DESC, symbol) AS rk
      FROM returns) u WHERE rk <= 5
UNION ALL
SELECT quote_date, asset_class, 'down', CAST(rk AS INT), symbol, daily_return
FROM (SELECT *, row_number() OVER (PARTITION BY quote_date, asset_class ORDER BY daily_return ASC, symbol) AS rk
      FROM returns) d WHERE rk <= 5
