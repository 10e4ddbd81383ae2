-- base: quotes_base
, bounds AS (SELECT symbol, asset_class, min(quote_date) AS first_date, max(quote_date) AS last_date
             FROM clean GROUP BY symbol, asset_class)
SELECT b.symbol, b.asset_class, b.first_date, b.last_date,
       CAST(count(t.trade_date) AS INT) AS expected_days,
       CAST(count(c.quote_date) AS INT) AS present_days,
       CASE WHEN count(t.trade_date) > 0 THEN count(c.quote_date) / count(t.trade_date) END AS coverage
FROM bounds b
LEFT JOIN (SELECT DISTINCT market, trade_date FROM trading_days) t ON t.market = b.asset_class AND t.trade_date BETWEEN b.first_date AND b.last_date
LEFT JOIN clean c ON c.symbol = b.symbol AND c.asset_class = b.asset_class AND c.quote_date = t.trade_date
GROUP BY b.symbol, b.asset_class, b.first_date, b.last_date
