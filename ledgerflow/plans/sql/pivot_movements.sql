-- base: ledger_base
SELECT file_path, batch_seq, name, account_id, value_date, amount FROM cells WHERE kind = 'movement'
