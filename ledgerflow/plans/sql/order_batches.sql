-- base: ledger_base
SELECT file_path, kind, batch_date, batch_seq FROM ordered
