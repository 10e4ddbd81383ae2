-- base: landing_base
, kinds AS (
  SELECT object_key, column_name,
         CASE WHEN regexp_matches(value, '^-?[0-9]+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
              WHEN regexp_matches(value, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') THEN 'decimal'
              WHEN lower(value) IN ('true', 'false') THEN 'boolean'
              WHEN value IS NOT NULL THEN 'text' END AS kind
  FROM cells)
SELECT h.object_key, h.column_name, h.position,
       count(*) FILTER (WHERE kind = 'integer') AS integer_values,
       count(*) FILTER (WHERE kind = 'decimal') AS decimal_values,
       count(*) FILTER (WHERE kind = 'boolean') AS boolean_values,
       count(*) FILTER (WHERE kind = 'text') AS text_values
FROM hdr h LEFT JOIN kinds USING (object_key, column_name)
GROUP BY ALL
