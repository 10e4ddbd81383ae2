-- base: ledger_base
, date_orders AS (
  SELECT value_date,
         CAST(row_number() OVER (ORDER BY first_seq, strftime(value_date, '%d/%m/%Y')) AS INT) AS date_order
  FROM (SELECT value_date, min(batch_seq) AS first_seq FROM cells GROUP BY value_date) x)
SELECT s.name, s.account_id, s.series_file, d.value_date, d.date_order,
       last_value(m.amount IGNORE NULLS) OVER (
         PARTITION BY s.name, s.account_id, s.series_file ORDER BY d.date_order
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amount
FROM (SELECT DISTINCT name, account_id, series_file FROM merged) s
CROSS JOIN date_orders d
LEFT JOIN merged m
  ON m.name IS NOT DISTINCT FROM s.name AND m.account_id IS NOT DISTINCT FROM s.account_id
 AND m.series_file IS NOT DISTINCT FROM s.series_file AND m.value_date = d.value_date
