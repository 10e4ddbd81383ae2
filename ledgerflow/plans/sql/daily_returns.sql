-- base: quotes_base
SELECT * FROM returns
