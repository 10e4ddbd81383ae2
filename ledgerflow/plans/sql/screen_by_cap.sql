SELECT snapshot_path, symbol, name, market_cap,
       CASE WHEN market_cap >= 200e9 THEN 'mega' ELSE 'large' END AS cap_tier
FROM stock_screens WHERE market_cap >= 10e9
