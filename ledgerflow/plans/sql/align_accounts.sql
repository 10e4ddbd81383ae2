-- base: ledger_base
SELECT coalesce(o.name, m.name) AS name,
       CASE WHEN o.present THEN o.account_id ELSE m.account_id END AS account_id,
       o.opening_amount, m.movement_total
FROM (SELECT name, account_id, max(amount) AS opening_amount, true AS present
      FROM cells WHERE kind = 'opening' GROUP BY name, account_id) o
FULL JOIN (SELECT name, account_id, CAST(sum(amount) AS DECIMAL(18,2)) AS movement_total
           FROM cells WHERE kind = 'movement' GROUP BY name, account_id) m
  ON o.name = m.name AND o.account_id = m.account_id
