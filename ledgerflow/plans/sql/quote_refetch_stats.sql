-- base: quotes_base
, fetches AS (
  SELECT symbol, asset_class, quote_date, fetched_at, max(close) AS close
  FROM quote_history GROUP BY ALL),
days AS (
  SELECT f.symbol, f.asset_class, f.quote_date, f.close AS first_close, c.close AS latest_close,
         count(*) OVER (PARTITION BY f.symbol, f.asset_class, f.quote_date) AS fetches
  FROM fetches f JOIN clean c USING (symbol, asset_class, quote_date)
  QUALIFY row_number() OVER (PARTITION BY f.symbol, f.asset_class, f.quote_date ORDER BY f.fetched_at) = 1)
SELECT symbol, asset_class, strftime(quote_date, '%Y-%m') AS month, count(*) AS days,
       count_if(fetches > 1) AS refetched_days,
       count_if(fetches > 1 AND first_close IS DISTINCT FROM latest_close) AS changed_days
FROM days GROUP BY ALL
