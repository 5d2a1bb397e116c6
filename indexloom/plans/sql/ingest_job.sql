-- The panel with the last run merged in.
-- uses: daily_market_cap
SELECT * FROM daily_market_cap
UNION ALL BY NAME
SELECT * FROM market_data ANTI JOIN daily_market_cap USING (ticker, trade_date)
