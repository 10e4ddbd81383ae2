-- base: quotes_base
SELECT l.symbol, l.cap_tier, g.last_date, g.last_close
FROM listings l
LEFT JOIN (SELECT symbol, max(quote_date) AS last_date, arg_max(close, quote_date) AS last_close
           FROM gold WHERE asset_class = 'stock' GROUP BY symbol) g USING (symbol)
