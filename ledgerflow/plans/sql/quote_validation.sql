-- base: quotes_base
, raw_checked AS (
  SELECT symbol, asset_class, quote_date, open, high, low, close, volume, fetched_at, list_filter([
      CASE WHEN close IS NULL THEN 'close_missing' END,
      CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
                OR coalesce(close <= 0, false) THEN 'non_positive' END,
      CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END,
      CASE WHEN (coalesce(open < low OR open > high, false) OR coalesce(close < low OR close > high, false))
                AND coalesce(high >= low, false) THEN 'outside_range' END,
      CASE WHEN coalesce(volume < 0, false) THEN 'volume_negative' END], lambda p: p IS NOT NULL) AS problems
  FROM quote_history)
SELECT * FROM raw_checked WHERE len(problems) > 0
