-- base: ledger_base
SELECT name, account_id, series_file, value_date, previous_amount, amount
FROM (SELECT *, lag(amount) OVER (PARTITION BY name, account_id, series_file ORDER BY value_date) AS previous_amount
      FROM balances) x
WHERE amount IS DISTINCT FROM previous_amount
