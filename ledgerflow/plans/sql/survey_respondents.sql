-- base: respondents_base
SELECT * FROM respondents
