-- base: quotes_base
, picked AS (
  SELECT r.symbol AS coin, r.quote_date, r.daily_return
  FROM returns r WHERE r.asset_class = 'crypto' AND r.symbol IN (SELECT coin_id FROM top_coins WHERE rank <= 20))
SELECT a.coin AS coin_a, b.coin AS coin_b, CAST(count(*) AS INT) AS common_days,
       CASE WHEN stddev_pop(a.daily_return) = 0 OR stddev_pop(b.daily_return) = 0 THEN NULL
            ELSE corr(a.daily_return, b.daily_return) END AS correlation
FROM picked a JOIN picked b ON a.quote_date = b.quote_date AND a.coin < b.coin
GROUP BY a.coin, b.coin
HAVING count(*) >= 30
