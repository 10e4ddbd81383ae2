-- base: ledger_base
SELECT name, account_id, series_file,
       CAST(max(amount) FILTER (WHERE value_date = DATE '2023-01-01') AS DOUBLE) AS d_20230101,
       CAST(max(amount) FILTER (WHERE value_date = DATE '2023-01-02') AS DOUBLE) AS d_20230102,
       CAST(max(amount) FILTER (WHERE value_date = DATE '2023-01-03') AS DOUBLE) AS d_20230103,
       CAST(max(amount) FILTER (WHERE value_date = DATE '2023-01-04') AS DOUBLE) AS d_20230104,
       CAST(max(amount) FILTER (WHERE value_date = DATE '2023-01-05') AS DOUBLE) AS d_20230105,
       CAST(max(amount) FILTER (WHERE value_date = DATE '2023-01-06') AS DOUBLE) AS d_20230106,
       CAST(max(amount) FILTER (WHERE value_date = DATE '2023-01-07') AS DOUBLE) AS d_20230107
FROM balances
GROUP BY name, account_id, series_file
ORDER BY account_id NULLS FIRST, name NULLS FIRST, series_file NULLS FIRST
