-- base: ledger_base
, opening AS (
  SELECT name, account_id, max(value_date) AS opened_on, arg_max(amount, value_date) AS opening
  FROM cells WHERE kind = 'opening' AND amount IS NOT NULL AND name IS NOT NULL AND account_id IS NOT NULL
  GROUP BY name, account_id),
moved AS (
  SELECT name, account_id, value_date, arg_max(amount, batch_seq) AS amount
  FROM cells WHERE kind = 'movement' AND amount IS NOT NULL AND name IS NOT NULL AND account_id IS NOT NULL
  GROUP BY name, account_id, value_date),
months AS (
  SELECT name, account_id, strftime(value_date, '%Y-%m') AS month, coalesce(any_value(opening), 0) AS opening,
         coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS money_in,
         coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS money_out
  FROM moved LEFT JOIN opening USING (name, account_id)
  WHERE opened_on IS NULL OR value_date > opened_on
  GROUP BY name, account_id, month)
SELECT name, account_id, month,
       opening + coalesce(sum(money_in + money_out) OVER (
         PARTITION BY name, account_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_balance,
       money_in, money_out,
       opening + sum(money_in + money_out) OVER (PARTITION BY name, account_id ORDER BY month) AS end_balance
FROM months
