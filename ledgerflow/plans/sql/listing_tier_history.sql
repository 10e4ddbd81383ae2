-- base: screens_base
, marked AS (
  SELECT *, no - row_number() OVER (PARTITION BY symbol, tier ORDER BY no) AS grp FROM tiered),
runs AS (
  SELECT symbol, tier, min(snapshot_modified_at) AS valid_from, max(no) AS last_no, CAST(count(*) AS INT) AS snapshots
  FROM marked GROUP BY symbol, tier, grp)
SELECT r.symbol, r.tier, r.valid_from, s.snapshot_modified_at AS valid_to, r.snapshots
FROM runs r LEFT JOIN snaps s ON s.no = r.last_no + 1
