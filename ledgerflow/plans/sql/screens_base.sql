-- Shared stages of the screener snapshots, in DuckDB SQL: snapshot order and per-row tiers.
WITH snaps AS (
  SELECT snapshot_path, snapshot_modified_at,
         row_number() OVER (ORDER BY snapshot_modified_at, snapshot_path) AS no
  FROM (SELECT DISTINCT snapshot_path, snapshot_modified_at FROM stock_screens) s),
tiered AS (
  SELECT r.*, s.no,
         CASE WHEN market_cap >= 200e9 THEN 'mega' WHEN market_cap >= 10e9 THEN 'large' ELSE 'other' END AS tier
  FROM stock_screens r JOIN snaps s USING (snapshot_path, snapshot_modified_at))
