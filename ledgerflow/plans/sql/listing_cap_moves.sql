WITH moves AS (
  SELECT symbol, lag(snapshot_path) OVER w AS from_snapshot, snapshot_path AS to_snapshot,
         lag(market_cap) OVER w AS old_cap, market_cap AS new_cap,
         market_cap - lag(market_cap) OVER w AS cap_change, row_number() OVER w AS place
  FROM stock_screens WHERE market_cap IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_modified_at, snapshot_path)),
largest AS (
  SELECT * FROM moves WHERE place > 1
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY abs(cap_change) DESC, place DESC) = 1)
SELECT s.symbol, from_snapshot, to_snapshot, old_cap, new_cap, cap_change
FROM (SELECT DISTINCT symbol FROM stock_screens) s LEFT JOIN largest USING (symbol)
