-- base: screens_base
SELECT symbol, (list(name ORDER BY no DESC))[1] AS name, (list(market_cap ORDER BY no DESC))[1] AS market_cap,
       min(snapshot_modified_at) AS first_seen_at, max(snapshot_modified_at) AS last_seen_at,
       max(no) = (SELECT max(no) FROM snaps) AS active
FROM tiered GROUP BY symbol
