-- base: landing_base
, firsts AS (
  SELECT column_name, CAST(row_number() OVER (ORDER BY first_key, first_pos) AS INT) AS position
  FROM (SELECT column_name, object_key AS first_key, position AS first_pos
        FROM hdr QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY object_key, position) = 1) f)
SELECT f.column_name, f.position,
       CASE WHEN c.text_values > 0 OR (c.boolean_values > 0 AND (c.integer_values > 0 OR c.decimal_values > 0)) THEN 'string'
            WHEN c.boolean_values > 0 THEN 'boolean'
            WHEN c.decimal_values > 0 THEN 'double'
            WHEN c.integer_values > 0 THEN 'bigint'
            ELSE 'string' END AS data_type,
       (SELECT count(DISTINCT object_key) FROM hdr h WHERE h.column_name = f.column_name) AS objects,
       (SELECT count(value) FROM cells x WHERE x.column_name = f.column_name) AS non_null
FROM firsts f LEFT JOIN counts c USING (column_name)
