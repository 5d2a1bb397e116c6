-- Entries and exits with ranks and causes.
-- uses: member_changes
SELECT e.trade_date, e.ticker, change_type, b.cap_rank AS rank_before, a.cap_rank AS rank_after,
       if(a.market_cap IS NULL OR b.market_cap IS NULL, 'missing_data', 'rank') AS cause
FROM member_changes e
JOIN calendar c USING (trade_date)
LEFT JOIN ranked b ON b.ticker = e.ticker AND b.trade_date = c.prev_date
LEFT JOIN ranked a ON a.ticker = e.ticker AND a.trade_date = e.trade_date
