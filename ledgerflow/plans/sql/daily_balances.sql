-- base: ledger_base
SELECT name, account_id, series_file, value_date, amount FROM balances
