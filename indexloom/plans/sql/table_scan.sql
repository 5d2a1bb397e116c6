-- The stored panel.
SELECT ticker, trade_date, price, market_cap FROM market_data
