-- base: ledger_base
SELECT account_id, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name) AS name_count,
       count(*) AS lines
FROM rows
WHERE name IS NOT NULL AND account_id IS NOT NULL
GROUP BY account_id
HAVING count(DISTINCT name) >= 2
