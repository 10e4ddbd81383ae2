-- base: ledger_base
SELECT value_date, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       count(amount) AS series_with_value, count(*) FILTER (WHERE amount IS NULL) AS series_null
FROM balances GROUP BY value_date
