-- The returns of the previous date's members.
-- uses: stock_returns, members
SELECT r.* FROM stock_returns r JOIN members m ON m.ticker = r.ticker AND m.trade_date = r.prev_date
