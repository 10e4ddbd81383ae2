-- base: ledger_base
SELECT file_path, line_no, nome, cpf, valor, data,
       list_filter([CASE WHEN bad_cpf THEN 'cpf' END, CASE WHEN bad_valor THEN 'valor' END,
                    CASE WHEN bad_data THEN 'data' END], lambda x: x IS NOT NULL) AS bad_fields
FROM lines WHERE bad_cpf OR bad_valor OR bad_data
