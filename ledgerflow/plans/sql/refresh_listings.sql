-- base: quotes_base
SELECT symbol, name, market_cap, cap_tier, snapshot_path FROM listings
