SELECT symbol, count(DISTINCT coin_id) AS coins, list_sort(list(DISTINCT coin_id)) AS coin_ids
FROM coin_markets
WHERE snapshot_at = (SELECT max(snapshot_at) FROM coin_markets)
GROUP BY symbol
HAVING count(DISTINCT coin_id) >= 2
