-- base: ledger_base
SELECT o.file_path, o.batch_date,
       count(r.line_no) AS lines,
       count(*) FILTER (WHERE r.value_date < o.batch_date) AS earlier_lines,
       count(*) FILTER (WHERE r.value_date > o.batch_date) AS later_lines,
       min(r.value_date) AS min_value_date
FROM ordered o LEFT JOIN rows r USING (file_path)
WHERE o.kind = 'movement'
GROUP BY o.file_path, o.batch_date
