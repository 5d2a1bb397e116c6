-- The sheet of members.
-- uses: daily_composition
SELECT * FROM daily_composition ORDER BY trade_date, ticker
