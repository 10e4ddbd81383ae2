-- base: quotes_base
SELECT * FROM latest_screen
