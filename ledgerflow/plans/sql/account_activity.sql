-- base: ledger_base
SELECT name, account_id, count(*) AS lines,
       count(DISTINCT value_date) FILTER (WHERE amount IS NOT NULL) AS active_days,
       min(value_date) AS first_value_date, max(value_date) AS last_value_date
FROM rows
WHERE kind = 'movement' AND name IS NOT NULL AND account_id IS NOT NULL
GROUP BY name, account_id
