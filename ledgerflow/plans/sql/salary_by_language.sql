-- base: landing_base
, respondents AS (
  SELECT row_number() OVER () AS id, * FROM stacked),
named AS (
  SELECT DISTINCT id, nullif(lower(trim(country, ' ')), '') AS country, lower(trim(part, ' ')) AS language, salary_usd
  FROM (SELECT id, country, salary_usd,
               unnest(string_split(concat_ws(';', main_language, languages, languages_1), ';')) AS part
        FROM respondents) p
  WHERE trim(part, ' ') <> '')
SELECT country, language, count(*) AS respondents, count(salary_usd) AS with_salary, median(salary_usd) AS median_salary
FROM named GROUP BY country, language
