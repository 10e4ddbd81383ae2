-- base: quotes_base
, dd AS (
  SELECT symbol, asset_class, quote_date, close,
         max(close) OVER (PARTITION BY symbol, asset_class ORDER BY quote_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM gold),
worst AS (
  SELECT symbol, asset_class, max(1 - close / peak) AS max_drawdown FROM dd GROUP BY symbol, asset_class),
trough AS (
  SELECT d.symbol, d.asset_class, min(d.quote_date) AS trough_date
  FROM dd d JOIN worst w USING (symbol, asset_class)
  WHERE 1 - d.close / d.peak = w.max_drawdown AND w.max_drawdown > 0
  GROUP BY d.symbol, d.asset_class)
SELECT w.symbol, w.asset_class, w.max_drawdown,
       (SELECT min(p.quote_date) FROM dd p, dd t
        WHERE p.symbol = w.symbol AND p.asset_class = w.asset_class
          AND t.symbol = w.symbol AND t.asset_class = w.asset_class AND t.quote_date = tr.trough_date
          AND p.quote_date <= tr.trough_date AND p.close = t.peak) AS peak_date,
       tr.trough_date
FROM worst w LEFT JOIN trough tr USING (symbol, asset_class)
