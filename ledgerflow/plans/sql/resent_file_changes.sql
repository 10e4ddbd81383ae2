-- base: ledger_base
, file_sums AS (
  SELECT file_path, nome AS name, TRY_CAST(cpf AS BIGINT) AS account_id,
         CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS value_date,
         CAST(sum(TRY_CAST(valor AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
  FROM lines JOIN (SELECT file_path FROM contract WHERE ok AND kind = 'movement') valid USING (file_path)
  GROUP BY ALL),
pairs AS (
  SELECT c.batch_date, c.file_path AS replaced_path, k.file_path AS kept_path
  FROM contract c JOIN chosen k ON k.kind = 'movement' AND k.batch_date = c.batch_date
  WHERE c.ok AND c.kind = 'movement' AND c.file_path <> k.file_path),
old_cells AS (SELECT p.*, s.* EXCLUDE (file_path) FROM pairs p JOIN file_sums s ON s.file_path = p.replaced_path),
new_cells AS (SELECT p.*, s.* EXCLUDE (file_path) FROM pairs p JOIN file_sums s ON s.file_path = p.kept_path)
SELECT coalesce(o.batch_date, n.batch_date) AS batch_date,
       coalesce(o.replaced_path, n.replaced_path) AS replaced_path,
       coalesce(o.kept_path, n.kept_path) AS kept_path,
       coalesce(o.name, n.name) AS name,
       coalesce(o.account_id, n.account_id) AS account_id,
       coalesce(o.value_date, n.value_date) AS value_date,
       CASE WHEN o.kept_path IS NULL THEN 'added' WHEN n.kept_path IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.amount AS old_amount, n.amount AS new_amount
FROM old_cells o
FULL JOIN new_cells n
  ON n.replaced_path = o.replaced_path AND n.value_date = o.value_date
 AND n.name IS NOT DISTINCT FROM o.name AND n.account_id IS NOT DISTINCT FROM o.account_id
WHERE o.kept_path IS NULL OR n.kept_path IS NULL OR o.amount IS DISTINCT FROM n.amount
