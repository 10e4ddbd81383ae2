WITH ranked AS (
  SELECT snapshot_at, coin_id,
         CAST(row_number() OVER (PARTITION BY snapshot_at ORDER BY market_cap DESC, symbol, coin_id) AS INT) AS rank
  FROM coin_markets WHERE market_cap IS NOT NULL),
snaps AS (
  SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at
  FROM (SELECT DISTINCT snapshot_at FROM coin_markets) s)
SELECT r.snapshot_at, r.coin_id, r.rank, p.rank AS previous_rank, CAST(p.rank - r.rank AS INT) AS rank_change
FROM ranked r JOIN snaps s USING (snapshot_at)
LEFT JOIN ranked p ON p.snapshot_at = s.previous_at AND p.coin_id = r.coin_id
