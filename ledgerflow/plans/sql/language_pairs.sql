-- base: respondents_base
, uses AS (SELECT respondent_id, unnest(languages) AS language FROM respondents),
users AS (SELECT language, count(*) AS users FROM uses GROUP BY language)
SELECT language_a, language_b, respondents, respondents / a.users AS share_of_a, respondents / b.users AS share_of_b,
       respondents * (SELECT count(DISTINCT respondent_id) FROM uses) / (a.users * b.users) AS lift
FROM (SELECT a.language AS language_a, b.language AS language_b, count(*) AS respondents
      FROM uses a JOIN uses b ON a.respondent_id = b.respondent_id AND a.language < b.language GROUP BY ALL) pairs
JOIN users a ON a.language = language_a JOIN users b ON b.language = language_b
