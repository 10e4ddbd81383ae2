-- base: quotes_base
SELECT symbol, asset_class, strftime(quote_date, '%Y-%m') AS month,
       (list(open ORDER BY quote_date))[1] AS open, max(high) AS high, min(low) AS low,
       (list(close ORDER BY quote_date DESC))[1] AS close, sum(volume) AS volume, CAST(count(*) AS INT) AS days
FROM gold GROUP BY symbol, asset_class, month
