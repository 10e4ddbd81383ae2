-- base: landing_base
SELECT column_name, raw AS token, count(*) AS fields
FROM raw_cells WHERE raw IN ('', 'NA', 'N/A', 'null', 'None', 'nan')
GROUP BY column_name, raw
