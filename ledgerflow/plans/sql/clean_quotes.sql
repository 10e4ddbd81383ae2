-- base: quotes_base
SELECT * FROM clean
