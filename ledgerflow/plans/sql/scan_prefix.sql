-- base: landing_base
SELECT object_key, line_no, column_name, value FROM cells
