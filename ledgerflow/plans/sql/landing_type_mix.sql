-- base: landing_base
SELECT column_name, integer_values, decimal_values, boolean_values, text_values
FROM counts
WHERE (integer_values > 0)::INT + (decimal_values > 0)::INT + (boolean_values > 0)::INT + (text_values > 0)::INT >= 2
