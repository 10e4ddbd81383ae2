-- Shared stages of the quote store, in DuckDB SQL: deduplicated quotes, checks, gold rows, returns.
WITH clean AS (
  SELECT symbol, asset_class, quote_date, open, high, low, close, volume, fetched_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY symbol, asset_class, quote_date
          ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                   open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
        FROM quote_history) x
  WHERE rn = 1),
checked AS (
  SELECT *, list_filter([
      CASE WHEN close IS NULL THEN 'close_missing' END,
      CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
                OR coalesce(close <= 0, false) THEN 'non_positive' END,
      CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END,
      CASE WHEN (coalesce(open < low OR open > high, false) OR coalesce(close < low OR close > high, false))
                AND coalesce(high >= low, false) THEN 'outside_range' END,
      CASE WHEN coalesce(volume < 0, false) THEN 'volume_negative' END], lambda p: p IS NOT NULL) AS problems
  FROM clean),
gold AS (
  SELECT symbol, asset_class, quote_date, open, high, low, close, volume, fetched_at
  FROM checked WHERE len(problems) = 0),
returns AS (
  SELECT * FROM (
    SELECT symbol, asset_class, quote_date,
           lag(quote_date) OVER w AS prev_date, close, lag(close) OVER w AS prev_close,
           close / lag(close) OVER w - 1 AS daily_return
    FROM gold WINDOW w AS (PARTITION BY symbol, asset_class ORDER BY quote_date)) r
  WHERE prev_date IS NOT NULL),
latest_screen AS (
  SELECT * FROM stock_screens WHERE snapshot_path = (
    SELECT snapshot_path FROM (SELECT DISTINCT snapshot_path, snapshot_modified_at FROM stock_screens
                               WHERE snapshot_path LIKE '%.csv') f
    ORDER BY snapshot_modified_at DESC, snapshot_path DESC LIMIT 1)),
listings AS (
  SELECT symbol, name, market_cap,
         CASE WHEN market_cap >= 200e9 THEN 'mega' ELSE 'large' END AS cap_tier, snapshot_path
  FROM latest_screen WHERE market_cap >= 10e9),
top_coins AS (
  SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, symbol, coin_id) AS INT) AS rank,
         coin_id, symbol, name, market_cap, current_price
  FROM coin_markets
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM coin_markets) AND market_cap IS NOT NULL
  QUALIFY rank <= 100)
