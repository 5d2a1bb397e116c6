-- The panel with the updates merged in.
-- uses: latest_updates
SELECT * FROM latest_updates
UNION ALL BY NAME
SELECT * FROM market_data ANTI JOIN latest_updates USING (ticker, trade_date)
