-- base: ledger_base
SELECT name, account_id, value_date,
       arg_min(amount, batch_seq) AS first_amount, min(batch_seq) AS first_batch_seq,
       arg_max(amount, batch_seq) AS final_amount, max(batch_seq) AS final_batch_seq,
       count(*) AS files,
       arg_max(amount, batch_seq) <> arg_min(amount, batch_seq) AS changed
FROM cells
WHERE amount IS NOT NULL AND name IS NOT NULL AND account_id IS NOT NULL
GROUP BY name, account_id, value_date
HAVING count(*) >= 2
