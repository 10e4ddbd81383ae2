-- base: ledger_base
, moved AS (
  SELECT name, account_id, value_date, arg_max(amount, batch_seq) AS amount
  FROM cells WHERE kind = 'movement' AND amount IS NOT NULL AND name IS NOT NULL AND account_id IS NOT NULL
  GROUP BY name, account_id, value_date),
centred AS (
  SELECT name, account_id, median(CAST(amount AS DECIMAL(22,4))) AS usual
  FROM moved GROUP BY name, account_id HAVING count(*) >= 10),
spreads AS (
  SELECT name, account_id, usual, median(abs(amount - usual)) AS spread
  FROM moved JOIN centred USING (name, account_id) GROUP BY name, account_id, usual)
SELECT name, account_id, value_date, amount, usual, spread
FROM moved JOIN spreads USING (name, account_id)
WHERE abs(amount - usual) > 20 * spread
