-- Shared stages of the extract loader, in DuckDB SQL: objects, parsed lines, headers, cells, classes.
WITH objs AS (
  SELECT * FROM landing_objects WHERE starts_with(object_key, 'extracts/survey/')),
usable AS (SELECT object_key FROM objs WHERE size_bytes > 0),
parsed AS (
  SELECT l.object_key, l.line_no,
         list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                       THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM landing_lines l JOIN usable USING (object_key)),
hdr_raw AS (
  SELECT object_key, unnest(fields) AS name, unnest(range(1, len(fields) + 1)) AS position
  FROM parsed WHERE line_no = 1),
hdr AS (
  SELECT object_key, CAST(position AS INT) AS position,
         CASE WHEN row_number() OVER (PARTITION BY object_key, name ORDER BY position) > 1
              THEN name || '_' || CAST(row_number() OVER (PARTITION BY object_key, name ORDER BY position) - 1 AS VARCHAR)
              ELSE name END AS column_name
  FROM hdr_raw),
raw_cells AS (
  SELECT p.object_key, p.line_no, h.column_name, h.position, p.fields[h.position] AS raw
  FROM parsed p JOIN hdr h USING (object_key) WHERE p.line_no > 1),
cells AS (
  SELECT object_key, line_no, column_name, position,
         CASE WHEN raw IN ('', 'NA', 'N/A', 'null', 'None', 'nan') THEN NULL ELSE raw END AS value
  FROM raw_cells),
classed AS (
  SELECT column_name,
         CASE WHEN regexp_matches(value, '^-?[0-9]+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
              WHEN regexp_matches(value, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') THEN 'decimal'
              WHEN lower(value) IN ('true', 'false') THEN 'boolean'
              ELSE 'text' END AS cls
  FROM cells WHERE value IS NOT NULL),
counts AS (
  SELECT column_name,
         count(*) FILTER (WHERE cls = 'integer') AS integer_values,
         count(*) FILTER (WHERE cls = 'decimal') AS decimal_values,
         count(*) FILTER (WHERE cls = 'boolean') AS boolean_values,
         count(*) FILTER (WHERE cls = 'text') AS text_values
  FROM classed GROUP BY column_name),
stacked AS (
  SELECT CAST(max(value) FILTER (WHERE column_name = 'respondent_id') AS BIGINT) AS respondent_id,
         max(value) FILTER (WHERE column_name = 'country') AS country,
         max(value) FILTER (WHERE column_name = 'age') AS age,
         max(value) FILTER (WHERE column_name = 'years_code') AS years_code,
         max(value) FILTER (WHERE column_name = 'main_language') AS main_language,
         CAST(max(value) FILTER (WHERE column_name = 'salary_usd') AS DOUBLE) AS salary_usd,
         max(value) FILTER (WHERE column_name = 'remote') AS remote,
         max(value) FILTER (WHERE column_name = 'comment') AS comment,
         max(value) FILTER (WHERE column_name = 'languages') AS languages,
         max(value) FILTER (WHERE column_name = 'languages_1') AS languages_1,
         max(value) FILTER (WHERE column_name = 'Age') AS "Age",
         max(value) FILTER (WHERE column_name = 'employment') AS employment
  FROM cells GROUP BY object_key, line_no)
