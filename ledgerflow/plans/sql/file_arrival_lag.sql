-- base: ledger_base
SELECT a.file_path, a.batch_date, a.modified_at,
       CAST(CAST(a.modified_at AS DATE) - a.batch_date AS INT) AS lag_days,
       EXISTS (SELECT 1 FROM tags b
               WHERE b.in_scope AND b.kind = 'movement'
                 AND ((b.batch_date < a.batch_date AND b.modified_at > a.modified_at)
                   OR (b.batch_date > a.batch_date AND b.modified_at < a.modified_at))) AS out_of_order
FROM tags a
WHERE a.in_scope AND a.kind = 'movement'
