-- base: screens_base
, o AS (SELECT symbol, tier FROM tiered WHERE no = (SELECT max(no) - 1 FROM snaps)),
n AS (SELECT symbol, tier FROM tiered WHERE no = (SELECT max(no) FROM snaps))
SELECT coalesce(n.symbol, o.symbol) AS symbol,
       CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed' ELSE 'tier_changed' END AS change,
       o.tier AS old_tier, n.tier AS new_tier
FROM o FULL JOIN n ON o.symbol = n.symbol
WHERE o.symbol IS NULL OR n.symbol IS NULL OR o.tier <> n.tier
