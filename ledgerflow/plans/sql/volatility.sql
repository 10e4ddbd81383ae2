-- base: quotes_base
SELECT symbol, asset_class, count(*) AS returns, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) AS stddev_return
FROM returns GROUP BY symbol, asset_class
