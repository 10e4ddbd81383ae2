-- base: quotes_base
SELECT rank, coin_id, symbol, name, market_cap, current_price FROM top_coins
