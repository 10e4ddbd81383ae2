-- base: ledger_base
SELECT b.name, b.account_id, b.series_file, e.month, b.value_date, b.amount
FROM balances b
JOIN (SELECT strftime(value_date, '%Y-%m') AS month, max(value_date) AS value_date
      FROM (SELECT DISTINCT value_date FROM merged) d GROUP BY 1) e USING (value_date)
