-- base: ledger_base
SELECT file_path, kind, batch_date FROM chosen
