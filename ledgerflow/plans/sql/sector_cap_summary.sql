SELECT snapshot_path, sector, count(*) AS stocks, count(market_cap) AS with_cap,
       sum(market_cap) AS total_cap, max(market_cap) AS max_cap
FROM stock_screens GROUP BY snapshot_path, sector
