-- base: ledger_base
, cut_cells AS (
  SELECT * FROM cells WHERE kind = 'opening' OR batch_seq IN (
    SELECT batch_seq FROM ordered WHERE kind = 'movement' AND batch_date <= DATE '2023-03-31')),
cut_merged AS (
  SELECT name, account_id, series_file, value_date,
         arg_max(amount, batch_seq) FILTER (WHERE amount IS NOT NULL) AS amount
  FROM (SELECT *, CASE WHEN name IS NULL OR account_id IS NULL THEN file_path END AS series_file FROM cut_cells) c
  GROUP BY name, account_id, series_file, value_date)
SELECT s.name, s.account_id, s.series_file, d.value_date,
       last_value(m.amount IGNORE NULLS) OVER (
         PARTITION BY s.name, s.account_id, s.series_file ORDER BY d.value_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amount
FROM (SELECT DISTINCT name, account_id, series_file FROM cut_merged) s
CROSS JOIN (SELECT DISTINCT value_date FROM cut_merged) d
LEFT JOIN cut_merged m
  ON m.name IS NOT DISTINCT FROM s.name AND m.account_id IS NOT DISTINCT FROM s.account_id
 AND m.series_file IS NOT DISTINCT FROM s.series_file AND m.value_date = d.value_date
