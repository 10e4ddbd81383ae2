-- base: landing_base
, placed AS (
  SELECT object_key, line_no, max(value) FILTER (WHERE column_name = 'respondent_id') AS id,
         max(value) FILTER (WHERE column_name = 'country') AS country,
         coalesce(max(value) FILTER (WHERE column_name = 'age'), max(value) FILTER (WHERE column_name = 'Age')) AS age,
         max(value) FILTER (WHERE column_name = 'years_code') AS years_code,
         list(value) FILTER (WHERE column_name IN ('main_language', 'languages', 'languages_1')) AS named,
         max(value) FILTER (WHERE column_name = 'salary_usd') AS salary_usd,
         max(value) FILTER (WHERE column_name = 'remote') AS remote,
         max(value) FILTER (WHERE column_name = 'employment') AS employment,
         max(value) FILTER (WHERE column_name = 'comment') AS comment
  FROM cells GROUP BY object_key, line_no),
respondents AS (
  SELECT CAST(id AS BIGINT) AS respondent_id, nullif(lower(trim(country, ' ')), '') AS country, age, years_code,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(coalesce(array_to_string(list_filter(named, lambda v: v IS NOT NULL), ';'), ''), ';'),
                          lambda p: lower(trim(p, ' '))),
           lambda p: p <> ''))) AS languages,
         CAST(salary_usd AS DOUBLE) AS salary_usd, remote, employment, comment, object_key,
         count(*) OVER (PARTITION BY CAST(id AS BIGINT)) AS deliveries
  FROM placed JOIN objs USING (object_key)
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY last_modified DESC, object_key DESC, line_no DESC) = 1)
