-- Shared stages of the ledger, in DuckDB SQL: file tags, line checks, contract, chosen files,
-- typed rows, per-file cells, merged cells and the filled balance grid.
WITH tags AS (
  SELECT file_path, file_name, modified_at, header, in_scope,
         CASE WHEN file_name = 'tabela_saldo_inicial.txt' THEN 'opening'
              WHEN contains(file_name, 'movimentacao') AND name_date IS NOT NULL THEN 'movement'
              WHEN contains(file_name, 'movimentacao') THEN 'bad_date'
              ELSE 'other' END AS kind,
         CASE WHEN file_name <> 'tabela_saldo_inicial.txt' AND contains(file_name, 'movimentacao')
              THEN name_date END AS batch_date
  FROM (
    SELECT *,
           CASE WHEN len(parts) >= 3
                 AND regexp_matches(parts[-3], '^[0-9]{1,2}$')
                 AND regexp_matches(parts[-2], '^[0-9]{1,2}$')
                 AND regexp_matches(parts[-1], '^[0-9]{4}$')
                THEN CAST(try_strptime(parts[-1] || '-' || parts[-2] || '-' || parts[-3], '%Y-%m-%d') AS DATE)
           END AS name_date
    FROM (
      SELECT file_path, modified_at, header,
             regexp_extract(file_path, '[^/]*$') AS file_name,
             string_split(split_part(regexp_extract(file_path, '[^/]*$'), '.', 1), '_') AS parts,
             regexp_matches(file_path, '^ledger/[^/]+/[^/]+\.txt$') AS in_scope
      FROM ledger_files) f) g),
lines AS (
  SELECT e.file_path, e.line_no, e.nome, e.cpf, e.valor, e.data, t.kind, t.batch_date,
         coalesce(e.cpf IS NOT NULL AND NOT regexp_matches(e.cpf, '^[0-9]{1,18}$'), false) AS bad_cpf,
         coalesce(e.valor IS NOT NULL AND NOT regexp_matches(e.valor, '^-?[0-9]+(\.[0-9]{1,2})?$'), false) AS bad_valor,
         coalesce(e.data IS NULL OR NOT regexp_matches(e.data, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                  OR try_strptime(e.data, '%d/%m/%Y') IS NULL, true) AS bad_data
  FROM ledger_entries e JOIN tags t USING (file_path)
  WHERE t.in_scope),
contract AS (
  SELECT file_path, kind, header_ok, lines, bad_values,
         header_ok AND bad_values = 0 AND kind <> 'bad_date' AS ok, batch_date
  FROM (
    SELECT t.file_path, t.kind, t.batch_date,
           coalesce(t.header = CASE WHEN t.kind IN ('movement', 'bad_date')
                                    THEN 'Nome;CPF;Movimentacao_dia;data'
                                    ELSE 'Nome;CPF;Saldo_Inicial_CC;data' END, false) AS header_ok,
           CAST(coalesce(s.lines, 0) AS BIGINT) AS lines,
           CAST(coalesce(s.bad_values, 0) AS BIGINT) AS bad_values
    FROM tags t
    LEFT JOIN (SELECT file_path, count(*) AS lines,
                      sum(CAST(bad_cpf AS INT) + CAST(bad_valor AS INT) + CAST(bad_data AS INT)) AS bad_values
               FROM lines GROUP BY file_path) s USING (file_path)
    WHERE t.in_scope) c),
chosen AS (
  SELECT file_path, kind, batch_date
  FROM (SELECT *, row_number() OVER (PARTITION BY kind, batch_date ORDER BY file_path DESC) AS rn
        FROM contract WHERE ok AND kind IN ('opening', 'movement')) x
  WHERE rn = 1),
ordered AS (
  SELECT file_path, kind, batch_date,
         CAST(CASE WHEN kind = 'opening' THEN 0
                   ELSE row_number() OVER (PARTITION BY kind ORDER BY batch_date, file_path) END AS INT) AS batch_seq
  FROM chosen),
rows AS (
  SELECT l.file_path, l.line_no, o.batch_seq, o.kind, o.batch_date,
         l.nome AS name, TRY_CAST(l.cpf AS BIGINT) AS account_id,
         TRY_CAST(l.valor AS DECIMAL(18,2)) AS amount,
         CAST(try_strptime(l.data, '%d/%m/%Y') AS DATE) AS value_date
  FROM lines l JOIN ordered o USING (file_path)),
cells AS (
  SELECT file_path, kind, batch_seq, name, account_id, value_date,
         CAST(CASE WHEN kind = 'opening' THEN max(amount) ELSE sum(amount) END AS DECIMAL(18,2)) AS amount
  FROM rows
  GROUP BY file_path, kind, batch_seq, name, account_id, value_date),
merged AS (
  SELECT name, account_id, series_file, value_date,
         arg_max(amount, batch_seq) FILTER (WHERE amount IS NOT NULL) AS amount,
         CAST(max(batch_seq) FILTER (WHERE amount IS NOT NULL) AS INT) AS winning_seq
  FROM (SELECT *, CASE WHEN name IS NULL OR account_id IS NULL THEN file_path END AS series_file FROM cells) c
  GROUP BY name, account_id, series_file, value_date),
balances AS (
  SELECT s.name, s.account_id, s.series_file, d.value_date,
         last_value(m.amount IGNORE NULLS) OVER (
           PARTITION BY s.name, s.account_id, s.series_file ORDER BY d.value_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amount
  FROM (SELECT DISTINCT name, account_id, series_file FROM merged) s
  CROSS JOIN (SELECT DISTINCT value_date FROM merged) d
  LEFT JOIN merged m
    ON m.name IS NOT DISTINCT FROM s.name AND m.account_id IS NOT DISTINCT FROM s.account_id
   AND m.series_file IS NOT DISTINCT FROM s.series_file AND m.value_date = d.value_date)
