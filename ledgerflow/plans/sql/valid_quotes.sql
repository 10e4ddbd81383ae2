-- base: quotes_base
SELECT * FROM gold
