-- base: ledger_base
SELECT o.file_path, o.batch_seq,
       count(r.line_no) AS lines,
       count(DISTINCT CASE WHEN r.name IS NOT NULL AND r.account_id IS NOT NULL
                           THEN r.name || '|' || CAST(r.account_id AS VARCHAR) END) AS accounts,
       count(*) FILTER (WHERE r.line_no IS NOT NULL AND r.amount IS NULL) AS null_amounts,
       CAST(sum(r.amount) AS DECIMAL(28,2)) AS total,
       count(DISTINCT r.value_date) AS value_dates
FROM ordered o LEFT JOIN rows r USING (file_path)
GROUP BY o.file_path, o.batch_seq
