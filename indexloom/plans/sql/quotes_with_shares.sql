-- The closes of listed companies with their shares.
-- uses: closes, implied_shares
SELECT ticker, trade_date, close_price, shares
FROM closes JOIN implied_shares USING (ticker)
WHERE ticker NOT LIKE '%,%' AND ticker IN (SELECT symbol FROM constituents)
