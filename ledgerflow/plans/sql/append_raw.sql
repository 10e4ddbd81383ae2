SELECT symbol, asset_class, quote_date, open, high, low, close, volume, fetched_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY symbol, asset_class, quote_date, fetched_at
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
      FROM quote_history) x
WHERE rn = 1
