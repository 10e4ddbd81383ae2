SELECT snapshot_at, CAST(rk AS INT) AS rank, coin_id, market_cap
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_at ORDER BY market_cap DESC, symbol, coin_id) AS rk
      FROM coin_markets WHERE market_cap IS NOT NULL) x
WHERE rk <= 10
