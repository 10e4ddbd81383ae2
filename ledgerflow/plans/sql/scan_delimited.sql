-- base: ledger_base
SELECT file_path, line_no, batch_seq, name, account_id, amount, value_date FROM rows
