-- base: ledger_base
, restated AS (
  SELECT name, account_id, value_date,
         arg_max(amount, batch_seq) - arg_min(amount, batch_seq) AS change
  FROM cells
  WHERE amount IS NOT NULL AND name IS NOT NULL AND account_id IS NOT NULL
  GROUP BY name, account_id, value_date
  HAVING count(*) >= 2)
SELECT name, account_id, count(*) AS restated_cells, count_if(change <> 0) AS changed_cells,
       sum(abs(change)) AS total_change, sum(change) AS net_change,
       rank() OVER (ORDER BY sum(abs(change)) DESC) AS rank
FROM restated
GROUP BY name, account_id
