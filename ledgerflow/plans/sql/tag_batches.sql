-- base: ledger_base
SELECT file_path, file_name, kind, batch_date, in_scope FROM tags
