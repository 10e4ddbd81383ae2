-- base: ledger_base
SELECT file_path, kind, header_ok, lines, bad_values, ok FROM contract
