-- Removals per ticker.
-- uses: members_removed
SELECT ticker, count(*) AS removals, min(trade_date) AS first_removed FROM members_removed GROUP BY ticker
