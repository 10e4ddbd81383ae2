-- base: ledger_base
SELECT e.file_path, e.nome, e.cpf, e.valor, e.data, count(*) AS copies, min(e.line_no) AS first_line_no
FROM ledger_entries e JOIN ordered o USING (file_path)
GROUP BY e.file_path, e.nome, e.cpf, e.valor, e.data
HAVING count(*) >= 2
