-- base: landing_base
SELECT * FROM stacked
